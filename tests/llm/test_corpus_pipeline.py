"""Each stage of the corpus pipeline on odd rows and clashing column names, and the workers' memory after packing."""

from __future__ import annotations

import random

import pytest

pytest.importorskip("courtline.llm")

from corpus_pipeline import STAGES, pack
from courtline.llm.common import map_batches

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "kept string, spans string, score string, _row string, _id string, n_words string")


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    texts = [prose(rng, 60), prose(rng, 80), None, "", prose(rng, 30_000), prose(rng, 50)]
    extra = ("kept", "spans", "score", "row", "id", "words")
    rows = [(i, text, None if i == 1 else "en", None if i == 1 else "host", 7, *extra) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).cache()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(0, 0), (1, 0)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name, stage", STAGES[:-1])
def test_stages_keep_clean_documents_and_all_their_columns(spark, docs, folder, name, stage):
    rows = {tuple(row) for row in docs.collect()}
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns and found.schema.simpleString() == docs.schema.simpleString()
    found = found.collect()
    assert {row.doc_id for row in found} >= {0, 1, 4}
    for row in found:
        length = 7 if name in ("toxicity", "near duplicates") else len(row.text)
        assert row.n_chars == length and (*row[:4], 7, *row[5:]) in rows
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_packing_leaves_no_words_in_the_workers(spark, docs, folder):
    assert {row.doc_id for row in pack(spark, docs, folder).collect()} == set(range(6))

    def left(rows):
        from courtline.llm import common

        yield from ((len(common._kept),) for _ in rows)

    assert {row.n for row in map_batches(docs.select("doc_id").repartition(8), left, "n int").collect()} == {1}
