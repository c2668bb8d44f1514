"""Named queries over one folder's text tables: each takes (spark, folder) and returns a DataFrame.

They read their tables whole. Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.bit_clusters import cluster_vectors
from courtline.llm.byte_bpe import encode_and_decode, read_ranks
from courtline.llm.language_model import score_texts
from courtline.llm.licenses import find_licenses
from courtline.llm.line_quality import apply_line_rules
from courtline.llm.near_copies import near_copies
from courtline.llm.neighbours import nearest_neighbours
from courtline.llm.packing import packed_documents
from courtline.llm.phrases import find_phrases
from courtline.llm.repeats import without_repeats
from courtline.llm.shingle_join import similar_documents
from courtline.llm.toxicity import learn_lexicon, score_toxicity
from courtline.llm.unigram_counts import count_tokens, read_pieces


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sequences(docs: DataFrame) -> DataFrame:
    """Documents packed into sequences of at most 2048 tokens of the word-level vocabulary."""
    return packed_documents(docs, Path(tokenizer_file("word_bpe_49k.json")).read_text(), capacity=2048)


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of at most 2048 tokens."""
    return sequences(table(spark, folder, "documents"))


def byte_encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all texts, with digests of their ids and of the bytes decoded from them."""
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encode_and_decode(table(spark, folder, "documents"), ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of all texts."""
    pieces = read_pieces(tokenizer_file("piece_bpe_32k.model"))
    return count_tokens(table(spark, folder, "documents"), pieces)


def line_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of all documents and whether the quality rules keep them."""
    return apply_line_rules(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "left_share"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, searched among all."""
    return nearest_neighbours(table(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every text once strings of 200 bytes that occur elsewhere are removed."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return without_repeats(table(spark, folder, "documents"), length=200).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85 % similarity of their four-word shingles."""
    return similar_documents(table(spark, folder, "documents"), words=4, percent=85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all texts, learned from labels outside the held-out fifth of ids."""
    docs = table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    lexicon = learn_lexicon(docs, table(spark, folder, "labels").where(fold != 0))
    return score_toxicity(docs.select("doc_id", "text"), *lexicon).select(
        "doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all texts, learned outside the held-out seventh of ids."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    scores = score_texts(table(spark, folder, "documents"), F.coalesce(fold != 2, F.lit(True)))
    return scores.select(
        "doc_id", (fold == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all texts."""
    return find_licenses(table(spark, folder, "documents"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector after ten rounds with eight centroids, in exact arithmetic."""
    return cluster_vectors(table(spark, folder, "embeddings"), clusters=8, rounds=10, scale=1024, seed=3)


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85 % similarity of their three-word shingles, and the one kept of each."""
    return near_copies(table(spark, folder, "documents"), words=3, percent=85)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases per language whose words belong together most."""
    return find_phrases(table(spark, folder, "documents"), longest=3, least=10, covered=50, top=2000)
