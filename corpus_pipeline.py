"""Turns a table of documents into packed training sequences, in five stages.

Each stage takes the session, the documents that the one before kept, and the folder of
the tables. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import map_batches, shared_folder, written
from courtline.llm.line_quality import apply_line_rules
from courtline.llm.queries import sequences, table
from courtline.llm.repeats import without_repeats
from courtline.llm.shingle_join import without_near_copies
from courtline.llm.toxicity import learn_lexicon, score_toxicity


def set_aside(docs: DataFrame, used: Sequence[str]) -> DataFrame:
    """The documents with numbered names for the columns a stage only carries, so that none clashes with its own."""
    carried = (F.col(f"`{name}`").alias(f"carried_{i}") for i, name in enumerate(docs.columns) if name not in used)
    return docs.select(*used, *carried)


def put_back(kept: DataFrame, docs: DataFrame, used: Sequence[str]) -> DataFrame:
    """The columns of ``docs`` under their own names, from rows that went through :func:`set_aside`."""
    return kept.select(*(
        F.col(name) if name in used else F.col(f"carried_{i}").alias(name) for i, name in enumerate(docs.columns)
    ))


def with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` of the present texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not, by all labels."""
    used = "doc_id", "text"
    plain = set_aside(docs, used)
    lexicon = learn_lexicon(plain, table(spark, sf_dir, "labels"))
    return put_back(score_toxicity(plain, *lexicon).where("score < 0.5"), docs, used)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their host's boilerplate lines."""
    used = "doc_id", "text", "source"
    plain = set_aside(docs, used)
    ruled = apply_line_rules(plain).withColumn("text", F.col("kept_text"))
    # Written before it is filtered: Spark would otherwise compute the rules again inside the filter.
    return with_length(put_back(written(ruled.select(*plain.columns, "kept")).where("kept"), docs, used))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    used = "doc_id", "text"
    return put_back(without_near_copies(set_aside(docs, used), words=5, percent=80), docs, used)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without strings of 200 bytes that stand elsewhere too; those left empty go."""

    def decoded(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *others, kept in rows:
            yield *others, kept.decode("utf-8", "ignore")  # a cut can fall inside a character

    used = "doc_id", "text"
    plain = set_aside(docs, used)
    columns = [name for name in plain.columns if name != "text"]
    schema = ", ".join(f"{name} {plain.schema[name].dataType.simpleString()}" for name in columns)
    kept = without_repeats(plain, length=200, others=columns)
    texts = map_batches(kept.select(*columns, "kept"), decoded, f"{schema}, text string")
    return with_length(put_back(texts.where("trim(text) <> ''"), docs, used))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of at most 2048 tokens."""
    return sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    folder = shared_folder(spark)
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
