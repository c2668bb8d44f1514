"""Text operators against brute force, exact round trips and the tokenizer libraries, on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

pytest.importorskip("courtline.llm")

from corpus_pipeline import drop_near_duplicates
from courtline.llm.byte_bpe import SPLIT, ByteCoder, encode_and_decode, read_ranks
from courtline.llm import language_model
from courtline.llm.language_model import context_sums, packed_counts, score_texts, unpacked_counts
from courtline.llm.licenses import TEMPLATES, aligned, find_licenses
from courtline.llm.line_quality import apply_line_rules
from courtline.llm.neighbours import nearest_neighbours
from courtline.llm.packing import plan_places, place_pieces, token_pieces
from courtline.llm.repeats import repeated_starts, without_repeats
from courtline.llm.shingle_join import (
    as_points,
    fine_counts,
    first_pairs,
    group_counts,
    most_shared,
    similar_documents,
    similar_points,
)
from courtline.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from courtline.llm.unigram_counts import UnigramTrie, count_tokens, read_pieces

SYLLABLES = ["ka", "lo", "mi", "ter", "su", "ven", "dro", "pi", "nal", "é", "ß"]


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def texts() -> list[str | None]:
    """Made-up texts with copies, near copies, a shared passage, periodic text, and odd ones."""
    rng = random.Random(4)
    plain = [prose(rng, n) for n in (3, 40, 90, 150, 150, 400)]
    passage = prose(rng, 60)
    near = plain[4].split()
    near[70] = "changed"
    return [*plain, plain[3], plain[3], " ".join(near), f"Before {passage} after", f"{passage}\n{plain[1]}",
            "ab" * 300, "a\x1cb   c\t", "", None, "one", "ONE", " \n ", "x " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "h", "extra") for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, spans string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_ids_match_the_library_and_decode_to_the_text(docs, empty):
    import tiktoken

    ranks = read_ranks(tokenizer("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    given = dict(enumerate(texts()))
    for row in encode_and_decode(docs, ranks).collect():
        text = given[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert encode_and_decode(empty, ranks).count() == 0


def test_an_edit_gives_the_tokens_of_a_new_encoding():
    coder, rng = ByteCoder(read_ranks(tokenizer("byte_bpe_multi_50k.tiktoken"))), random.Random(2)
    for _ in range(50):
        data, last = prose(rng, 20).encode(), [-1]
        coder.extend(data, last)
        start = rng.randint(0, len(data))
        stop = rng.randint(start, len(data))
        edited, tokens = coder.edit(data, last, start, stop, b"new bytes")
        fresh = [-1]
        coder.extend(edited, fresh)
        assert edited == data[:start] + b"new bytes" + data[stop:] and tokens == fresh


def test_packing_places_every_token_once(docs, empty):
    definition = Path(tokenizer("word_bpe_49k.json")).read_text()
    placed = place_pieces(token_pieces(docs, definition, capacity=64), capacity=64).collect()
    taken: dict[int, list[tuple[int, int]]] = {}
    for row in placed:
        taken.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for spans in taken.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64
    assert {row.doc_id for row in placed} == set(range(len(texts())))
    assert len(taken) <= -(-sum(row.length for row in placed) // 64) + 1
    assert place_pieces(token_pieces(empty, definition)).count() == 0


def test_plans_hold_each_count():
    rng = random.Random(1)
    for _ in range(50):
        histogram = {rng.randint(1, 50): rng.randint(1, 40) for _ in range(rng.randint(1, 20))}
        held = Counter()
        for length, _, count, _, offset in plan_places(histogram, 50):
            assert offset + length <= 50
            held[length] += count
        assert held == histogram


def test_unigram_counts_match_plain_dynamic_programming(docs):
    pieces = read_pieces(tokenizer("piece_bpe_32k.model"))
    trie = UnigramTrie(pieces)

    def plain(word: str) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(best[a][0] + pieces[word[a:end]], -best[a][1] - 1) for a in range(end) if word[a:end] in pieces]
            if word[end - 1] not in pieces:
                n = len(word[end - 1].encode())
                options.append((best[end - 1][0] + n * trie.unknown, -best[end - 1][1] - n))
            score, count = max(options)
            best.append((score, -count))
        return best[-1][1]

    given = dict(enumerate(texts()))
    for row in count_tokens(docs.where("doc_id <> 18"), pieces).collect():
        assert row.n_tokens == sum(plain("▁" + word) for word in (given[row.doc_id] or "").split())


def test_repeated_starts_match_counting():
    rng = random.Random(3)
    for _ in range(100):
        length = rng.choice([4, 8, 13])
        pieces = list({bytes(rng.choices(b"ab", k=rng.randint(length, 60))) for _ in range(5)})
        counts = Counter(p[i : i + length] for p in pieces for i in range(len(p) - length + 1))
        expected = [[i for i in range(len(p) - length + 1) if counts[p[i : i + length]] > 1] for p in pieces]
        assert [found.tolist() for found in repeated_starts(pieces, [1] * len(pieces), length)] == expected


def test_repeats_are_removed_exactly(docs, empty):
    given = {i: (text or "").encode() for i, text in enumerate(texts())}
    counts = Counter(t[i : i + 200] for t in given.values() for i in range(len(t) - 199))
    for row in without_repeats(docs).collect():
        text = given[row.doc_id]
        gone = {k for i in range(len(text) - 199) if counts[text[i : i + 200]] > 1 for k in range(i, i + 200)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
    assert without_repeats(empty).count() == 0


def test_similar_documents_match_all_pairs(docs, empty):
    sets = {}
    for i, text in enumerate(texts()):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in similar_documents(docs, 4, 85).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}
    assert similar_documents(empty).count() == 0


def test_rows_with_repeated_or_missing_ids_keep_their_own_links(spark):
    rng = random.Random(11)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    rows = [(5, a), (5, b), (3, a + " more"), (4, b + " more"), (None, c), (None, d), (7, d + " more"), (None, None), (5, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((row.doc_id, row.component_id) for row in similar_documents(table).collect())
    assert found == Counter([(5, 3), (5, 4), (3, 3), (4, 4), (None, None), (None, 7), (7, 7), (None, None), (5, 5)])
    kept = [tuple(row) for row in drop_near_duplicates(spark, table, "").collect()]
    assert Counter(kept) == Counter([rows[i] for i in (2, 3, 4, 6, 7, 8)])


def test_one_common_shingle_does_not_hide_a_family(spark):
    rows = [(0, [1, 50, 60, 70]), (1, [3, 51, 61, 71]), *((i, [1, 2, 3, 4 + i]) for i in range(5, 9)), (9, [8])]
    classes = spark.createDataFrame(rows, "id long, smallest array<long>")
    assert sorted(map(tuple, first_pairs(classes).collect())) == [(6, 5), (7, 5), (8, 5)]


def test_fine_counts_never_understate_what_sets_share():
    rng = np.random.default_rng(9)
    for size in (1, 30, 900, 5000):
        a = rng.integers(0, 2**32, size, np.uint32)
        b = np.concatenate((a[: size // 2], rng.integers(0, 2**32, size, np.uint32)))
        assert len(np.intersect1d(a, b)) <= most_shared(fine_counts(a), fine_counts(b)) <= size
    assert most_shared(fine_counts(np.zeros(300, np.uint32)), fine_counts(a)) == float("inf")


def test_the_tree_keeps_every_similar_pair_of_other_families():
    rng = np.random.default_rng(12)
    base = rng.integers(0, 2**32, 60_000, np.uint64)
    sets = [np.unique(np.concatenate((base[:size], rng.integers(0, 2**32, new, np.uint64))))
            for size in (40, 300, 60_000) for new in (0, 1, size // 20, size // 3) for _ in range(12)]
    sizes, families = np.array([len(x) for x in sets]), np.arange(len(sets)) // 2
    found = set(similar_points(as_points([group_counts(x) for x in sets]), sizes, families, 85))
    found |= {(b, a) for a, b in found}
    for a in range(len(sets)):
        for b in range(a):
            shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True)) if sizes[a] < 2 * sizes[b] < 4 * sizes[a] else 0
            if families[a] != families[b] and 100 * shared >= 85 * (sizes[a] + sizes[b] - shared):
                assert (a, b) in found
            assert families[a] != families[b] or (a, b) not in found


def test_line_rules_remove_boilerplate_and_keep_clean_documents(spark, empty):
    rng = random.Random(6)
    rows = [(i, f"{prose(rng, 30)}\nSubscribe to our letter", "h") for i in range(40)]
    rows += [(90, "few words", "h"), (91, None, None), (92, "Subscribe to our letter\n" * 5, "h"), (93, "a b c d e f " * 9, "h")]
    found = {row.doc_id: row for row in apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(found[i].kept and "Subscribe" not in found[i].kept_text for i in range(40))
    assert not any(found[i].kept for i in (90, 91, 92, 93))
    assert (found[93].n_repeat_words, found[92].n_dup_lines, found[91].n_words) == (54, 4, 0)
    assert apply_line_rules(empty).count() == 0


def test_documents_that_share_a_template_count_one_by_one(spark):
    rng = random.Random(7)
    template = "\n".join(prose(rng, 12) for _ in range(10))
    rows = [(i, f"{template}\n{prose(rng, 12)}", "h") for i in range(30)]
    found = apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {row.doc_id: row.kept_text for row in found} == {i: text.split("\n")[-1] for i, text, _ in rows}
    assert not any(row.kept for row in found)


def test_the_limit_for_boilerplate_does_not_rise_with_the_host(spark):
    rng = random.Random(10)
    rows = [(i, prose(rng, 12) + "\nSubscribe to our letter" * (i < 15), host) for host in ("h", None) for i in range(1600)]
    rows += [(i, prose(rng, 12) + "\nSubscribe to our letter", "small") for i in range(10)]
    found = apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == len(rows) and {row.source for row in found if "Subscribe" in row.kept_text} == {"small"}


def test_neighbours_match_brute_force_on_a_small_table(spark):
    vectors = np.random.default_rng(3).normal(size=(60, 8)).astype("f4")
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 10 = 0").collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    for query in range(0, 60, 10):
        scores = unit @ unit[query]
        expected = sorted((i for i in range(60) if i != query), key=lambda i: (-round(scores[i], 12), i))[:5]
        assert [row.vec_id for row in sorted(found, key=lambda row: row.rank) if row.query_id == query] == expected


def test_one_longer_vector_does_not_hide_the_others(spark):
    vectors = np.random.default_rng(13).normal(size=(30, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100, [1.0] * 9)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 10 = 0").collect()
    assert Counter(row.query_id for row in found) == {0: 5, 10: 5, 20: 5}


def test_alignment_increases_and_notices_are_found(spark):
    pairs = aligned("x the big red fox y".split(), "the red fox z".split())
    assert pairs == [(1, 0), (3, 1), (4, 2)]
    rows = [(1, "Intro. Released under the MIT License. More"), (2, "nothing here"), (3, None), (4, "All rights reserved. " * 2)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((row.doc_id, row.license) for row in found) == {(1, "MIT"): 1, (4, "all-rights-reserved"): 2}


def test_standard_headers_are_told_apart(spark):
    # Made-up files around the notices that projects copy into them.
    named = [(name, text) for name, text in TEMPLATES if len(text) > 150]
    rows = [(i, "# made for a test\n# " + text.replace(", ", ",\n# ") + "\nimport os\n" + "x = 1\n" * 50) for i, (_, text) in enumerate(named)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((row.doc_id, row.license) for row in found) == Counter((i, name) for i, (name, _) in enumerate(named))


def test_toxicity_is_learned_and_seen_through_disguises(spark, empty):
    # The insults and all texts are made up for this test.
    rng = random.Random(8)
    rows = [(i, prose(rng, 30) + (" grobnik " if i % 4 == 0 else " ") + prose(rng, 5), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = learn_lexicon(table.select("doc_id", "text"), table.where("doc_id < 150").select("doc_id", "toxic"))
    scored = score_toxicity(table.where("doc_id >= 150"), *lexicon).collect()
    assert all((row.score >= 0.5) == bool(row.toxic) for row in scored)
    assert Lexicon(lexicon[0]).density("such a GR0BN1K!") > 0 == Lexicon(lexicon[0]).density("")
    assert score_toxicity(empty, *lexicon).count() == 0


def test_the_language_model_beats_word_frequencies(spark):
    # Made-up text in which each word follows one other.
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(["red fox", "big cat", "old owl"]) for _ in range(40))) for i in range(60)] + [(99, None), (98, "zzz")]
    from pyspark.sql import functions as F

    scores = {row.doc_id: row for row in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 40).collect()}
    assert all(scores[i].score > 0.7 * scores[i].base_score for i in range(40, 60))
    assert (scores[99].n_tokens, scores[98].n_tokens, scores[98].n_known) == (1, 2, 1)
    assert scores[0].train_tokens == 40 * 81


def test_words_of_every_rank_are_scored_by_what_stands_before_them(spark, monkeypatch):
    # Made-up words in pairs; only a few are trained together and held by workers, so that all ways of scoring take part.
    from pyspark.sql import functions as F

    monkeypatch.setattr(language_model, "HELD_WORDS", 2100)
    rng = random.Random(14)
    firsts = [f"w{k}" for k in range(2600)]
    texts = [" ".join(f"{w} after{w}" for w in rng.choices(firsts, k=300)) for _ in range(60)]
    words = sorted({word for text in texts for word in text.split()})
    rows = [(-1 - i, text) for i, text in enumerate(texts)] + [(i, f"w7 {word}") for i, word in enumerate([*words, "unknown"])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {row.doc_id: row for row in score_texts(table, F.col("doc_id") < 0).collect()}
    assert len(scores) == len(rows) and scores[len(words)].n_known == 2
    assert all(scores[i].n_known == 3 for i in range(len(words)))
    assert all(scores[-1 - i].score > scores[-1 - i].base_score for i in range(60))


def test_context_sums_do_not_depend_on_how_rows_are_cut(monkeypatch):
    rng = np.random.default_rng(15)
    even = rng.normal(size=(50, 4)).astype("f4")
    rows = sorted((b"%d" % rng.integers(9), rng.integers(0, 50, rng.integers(1, 6)).astype("<u2").tobytes()) for _ in range(40))
    for size in (1, 2, 7, 100):
        monkeypatch.setattr(language_model, "BLOCK", size)
        found = {w: (n, total) for part in context_sums(iter(rows), even) for w, n, total in zip(*part, strict=True)}
        assert list(found) == sorted({word for word, _ in rows})
        for word, (n, total) in found.items():
            before = np.frombuffer(b"".join(row for name, row in rows if name == word), "<u2")
            assert n == len(before) and np.allclose(total, even[before].sum(axis=0), atol=1e-4)


def test_counts_of_contexts_travel_in_few_bytes():
    counts = np.zeros(2048, np.uint64)
    counts[[3, 700, 2047]] = 1, 2**40, 7
    assert np.array_equal(unpacked_counts(packed_counts(counts)), counts)
    assert len(packed_counts(counts)) < 200
