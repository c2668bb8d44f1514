"""Vector clusters, near copies by compressed sketches, and phrases, against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

pytest.importorskip("courtline.llm")

from courtline.llm import near_copies as copies
from courtline.llm import phrases
from courtline.llm.bit_clusters import as_planes, cluster_vectors, component_sums, dot_products
from courtline.llm.near_copies import REGISTERS, chance, near_copies, sketch
from courtline.llm.phrases import find_phrases, tile_counts


def test_bit_planes_give_exact_products_and_sums():
    rng = np.random.default_rng(5)
    for width in (1, 2, 11, 28):
        high = 1 << (width - 1)
        a, b = (rng.integers(-high, high, (n, 64)) for n in (50, 4))
        a[0], b[0] = -high, -high
        assert (dot_products(as_planes(a, width), as_planes(b, width)) == a @ b.T).all()
        assert (component_sums(as_planes(a, width)) == a.sum(axis=0)).all()


def plain_clusters(vectors: dict[int, list[float]], clusters: int, rounds: int) -> dict[int, tuple]:
    whole = {key: [math.floor(1024 * float(x)) for x in v] for key, v in vectors.items()}
    order = sorted(whole, key=lambda key: hashlib.sha256(f"3:{key}".encode()).hexdigest())
    centroids = [whole[key] for key in order[:clusters]]

    def near(v: list[int]) -> tuple[int, int]:
        return min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members: dict[int, list[list[int]]] = {}
        for v in whole.values():
            members.setdefault(near(v)[1], []).append(v)
        for k, rows in members.items():
            centroids[k] = [sum(column) // len(rows) for column in zip(*rows, strict=True)]
    placed = {key: near(v) for key, v in whole.items()}
    inertia = sum(far for far, _ in placed.values())
    return {
        key: (k, far, sum(f for f, other in placed.values() if other == k), inertia,
              hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for key, (far, k) in placed.items()
    }


def test_clusters_match_plain_arithmetic_and_leave_out_unusable_vectors(spark):
    rng = random.Random(3)
    middles = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(6)]
    vectors = {i: [x + rng.gauss(0, 0.2) for x in middles[i % 6]] for i in range(300)}
    vectors[300] = vectors[299]
    odd = {400: None, 401: [], 402: [1.0] * 63, 403: [math.nan] + [0.0] * 63, 404: [math.inf] + [0.0] * 63,
           405: [None] + [0.0] * 63, 406: [0.5] * 65}
    rows = [(key, v, "x") for key, v in (vectors | odd).items()]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(5)
    found = {row[0]: tuple(row)[1:] for row in cluster_vectors(frame).collect()}
    assert found == plain_clusters(vectors, 8, 10)


def test_few_no_and_repeated_vectors_can_be_clustered(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    same = spark.createDataFrame([(1, [0.25] * 64), (1, [0.25] * 64), (None, [-0.5] * 64)], schema)
    rows = cluster_vectors(same).collect()
    assert len(rows) == 3 and all(row.distance == row.inertia == 0 for row in rows)
    with pytest.raises(ValueError):
        cluster_vectors(spark.createDataFrame([(1, [1e9] * 64)], schema))


def plain_phrases(rows: list[tuple[str | None, str | None]], longest: int, least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    totals: Counter = Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\\x0a-\\x0d]", lower):
            words = re.findall("[^ \\t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang or "und", Counter()).update(
                    tuple(words[i : i + size]) for i in range(len(words) - size + 1)
                )
    found = []
    for lang, f in counts.items():
        phrases = [p for p, a in f.items() if len(p) > 1 and a >= least]
        held: Counter = Counter()
        for p in phrases:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    held[p[i : i + size]] = max(held[p[i : i + size]], f[p])
        rows_of = []
        for p in phrases:
            if held[p] and 100 * held[p] >= 50 * f[p]:
                continue
            score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows_of.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows_of)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_match_plain_counts(spark, longest):
    rng = random.Random(7)
    words = ["The", "of", "red", "house", "ÄRGER", "x\x1c", "new", "york", "times", "a"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", "  ", "\t", " ", " ", ", ", "\n"]) for _ in range(rng.randint(0, 40)))
        rows.append((rng.choice(["en", "en", "de", None]), text + rng.choice(["", "new york times " * 3])))
    rows += [("en", None), ("en", ""), (None, " ,. "), ("fr", "once only"), ("en", "la la " * 3000), rows[0], rows[0]]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "lang string, text string, n string").repartition(3)
    found = sorted(map(tuple, find_phrases(frame, longest=longest, top=60).collect()))
    assert found == plain_phrases(rows, longest, 10, 60)


def test_no_texts_have_no_phrases(spark):
    assert find_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_dense_and_sparse_tiles_count_alike(monkeypatch):
    rng = np.random.default_rng(2)
    left = np.concatenate((rng.integers(0, 40, 5000), rng.integers(0, phrases.RANKED, 5000), -rng.integers(1, 9, 500)))
    right = np.concatenate((rng.integers(2000, 2040, 5000), rng.integers(0, phrases.RANKED, 5000), rng.integers(-9, 9, 500)))
    plain = Counter(zip(left.tolist(), right.tolist(), strict=True))
    for full in (1, 1000, 10**9):
        monkeypatch.setattr(phrases, "FULL", full)
        found = [zip(*(x.tolist() for x in part), strict=True) for part in tile_counts(left, right)]
        rows = [row for part in found for row in part]
        assert len(rows) == len(plain) and {(a, b): n for a, b, n in rows} == plain


def plain_sets(texts: list[str | None], words: int) -> list[set]:
    sets = []
    for text in texts:
        found = re.findall("[^ \\t-\\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(words, len(found))
        sets.append({tuple(found[i : i + width]) for i in range(len(found) - width + 1)} if found else set())
    return sets


def plain_components(sets: list[set], percent: int) -> list[int]:
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return component


def made_up_copies() -> list[str | None]:
    """Texts made up for the test: families of edited copies, chains of them, half-equal ones, short and odd ones."""
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(500)]

    def prose(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    texts: list[str | None] = [None, "", " ", "one", "ONE", "two words", "Two  words", "now three words", "x " * 4000]
    for length in (8, 15, 25, 60, 200, 900):
        for _ in range(6):
            copy = prose(length)
            for _ in range(8):
                texts.append(" ".join(copy))
                for _ in range(max(1, length // 70)):
                    copy[rng.randrange(length)] = rng.choice(vocabulary)
    half = prose(150)
    texts += [" ".join(half + prose(150)) for _ in range(60)]
    rng.shuffle(texts)
    return texts


def test_matrix_products_count_shared_members(monkeypatch):
    monkeypatch.setattr(copies, "COLUMNS", 16)
    rng = np.random.default_rng(4)
    a, b = ([np.unique(rng.integers(0, 300, rng.integers(1, 90), np.uint64)) for _ in range(n)] for n in (12, 7))
    assert copies.overlaps(a, b).tolist() == [[len(np.intersect1d(x, y)) for y in b] for x in a]


@pytest.mark.parametrize("block", [1000, 7])
def test_near_copies_match_plain_comparison(spark, block, monkeypatch):
    monkeypatch.setattr(copies, "BLOCK", block)
    texts = made_up_copies()
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(4)
    found = near_copies(frame, words=3, percent=85).collect()
    sets = plain_sets(texts, 3)
    component = plain_components(sets, 85)
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), component[i], i == component[i]) for i in range(len(texts))]


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(9)
    errors = []
    for size in (30, 300, 30_000):
        for _ in range(40):
            pool = np.unique(rng.integers(0, 2**64, 2 * size, np.uint64))
            cut = len(pool) // 4
            a, b = sketch(np.sort(pool[: 3 * cut])), sketch(np.sort(pool[cut:]))
            expected = chance(np.array(3 * cut), np.array(len(pool) - cut))
            errors.append(((a == b).mean() - expected) / (1 - expected) - 2 * cut / len(pool))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.12
    apart = [
        (sketch(np.unique(rng.integers(0, 2**64, 50_000, np.uint64))) == sketch(np.unique(rng.integers(0, 2**64, 9_000, np.uint64)))).sum()
        for _ in range(400)
    ]
    expected = float(chance(np.array(50_000), np.array(9_000))) * REGISTERS
    assert expected / 1.6 < np.mean(apart) < 1.6 * expected


def test_repeated_missing_ids_and_empty_tables(spark):
    text = "some words that stand in each of these rows"
    rows = [(5, text), (5, "another text with the same id"), (None, text), (7, text), (None, "alone without id"), (8, None)]
    found = {(r.doc_id, r.component_id, r.kept) for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(5, 5, True), (None, 5, False), (7, 5, False), (None, None, True), (8, 8, True)}
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
