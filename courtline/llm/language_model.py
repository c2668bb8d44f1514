"""Scores texts by a log-bilinear language model trained with noise-contrastive estimation.

A word's score after another is the product of two learned vectors plus a bias. Training
tells observed word pairs from noise, over pair counts of all training texts. Batched
matrix products then normalise the scores of all words after each context into log
probabilities.

The most frequent words are trained together. All others share one outcome, and within it
a second model tells them apart. With the contexts' vectors given, the objective falls
into one part per word, so Spark trains these words side by side, however many the corpus
holds. Words that few workers can expect to meet are looked up by a join.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import Scratch, map_batches

#: Stands for the end of a text among the words, which never hold white space.
END = b"\n"
#: Outcomes of the model: its most frequent words, and one for all others.
OUTCOMES = 2048
#: Contexts for words outside the vocabulary, told apart by their last bytes.
ENDINGS = 256
#: Frequent words whose counts every worker holds; the others are joined.
HELD_WORDS = 100_000
#: Occurrences that a word outside the joint training needs for a vector of its own.
LEAST = 3
#: Occurrences' worth of belief that a word stands after all contexts alike.
PRIOR = 10.0
#: Longest vector of a context in the second model.
REACH = 3.0
#: Tokens whose contexts a task gathers before it passes them on, and words it trains at once.
GATHERED, BLOCK = 1_000_000, 2048


def tokens(text: str | None) -> list[bytes]:
    """Words without ASCII white space, A to Z in lower case, and the end."""
    return [*(text or "").encode().lower().split(), END]


def train(pairs: np.ndarray, size: int = 32, steps: int = 120, noise: int = 10, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probabilities of each outcome (columns) after each context (rows), from counts of pairs, and the contexts' vectors.

    Each step compares all pairs with the noise expected beside them, ``noise`` words
    for each observed one, drawn by frequency. Starts from plain frequencies.
    """
    pairs = pairs.astype("f4")
    rng = np.random.default_rng(5)
    share = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * pairs.shape[1])
    noisy = np.log(noise * share)
    expected = noise * pairs.sum(axis=1, keepdims=True) * share
    total = max(1.0, float(pairs.sum()))
    contexts, words = (rng.normal(0, 0.1, (n, size)).astype("f4") for n in pairs.shape)
    values = [contexts, words, np.log(share).astype("f4")]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        contexts, words, bias = values
        likely = 1 / (1 + np.exp(np.clip(noisy - bias - contexts @ words.T, -60, 60)))
        error = (pairs - (pairs + expected) * likely) / total
        slopes = error @ words - 1e-8 * contexts, error.T @ contexts - 1e-8 * words, error.sum(axis=0)
        for value, slope, mean, square in zip(values, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            fixed = mean / (1 - 0.9**step), np.sqrt(square / (1 - 0.99**step)) + 1e-9
            value += rate * (1 - step / (steps + 1)) * fixed[0] / fixed[1]
    contexts, words, bias = values
    scores = contexts @ words.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    return ((scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / math.log(10)).astype("f4"), contexts


def even_contexts(contexts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The contexts' vectors moved and stretched so that, by weight, they have mean 0 and unit covariance."""
    if not weights.sum():
        return np.zeros(contexts.shape, "f4")
    share = weights / weights.sum()
    apart = contexts - share @ contexts
    spread, axes = np.linalg.eigh((apart * share[:, None]).T @ apart)
    even = apart @ axes / np.sqrt(np.maximum(spread, 1e-4 * spread.max() + 1e-12))
    return (even * np.minimum(1, REACH / np.maximum(np.linalg.norm(even, axis=1, keepdims=True), 1e-9))).astype("f4")


def context_sums(rows: Iterator[tuple], even: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Blocks of words, how often each occurs, and the sum of the contexts' vectors before it.

    Takes rows of a word and contexts (16-bit numbers) before it, in order of the words.
    The last word of a block waits for the next one, which may go on with it.
    """
    names: list[bytes] = []
    counts, sums = np.empty(0, np.int64), np.empty((0, even.shape[1]))
    while block := list(islice(rows, BLOCK)):
        words, before = zip(*block, strict=True)
        sizes = np.array([len(row) // 2 for row in before])
        vectors = even[np.frombuffer(b"".join(before), "<u2")]
        names += words
        counts = np.concatenate((counts, sizes))
        sums = np.concatenate((sums, np.add.reduceat(vectors, np.cumsum(sizes) - sizes, axis=0, dtype=float)))
        starts = [at for at, word in enumerate(names) if not at or word != names[at - 1]]
        names, counts, sums = [names[at] for at in starts], np.add.reduceat(counts, starts), np.add.reduceat(sums, starts, axis=0)
        if len(names) > 1:
            yield names[:-1], counts[:-1], sums[:-1]
            names, counts, sums = names[-1:], counts[-1:], sums[-1:]
    if names:
        yield names, counts, sums


def word_vectors(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The words' vectors, from what :func:`context_sums` gives.

    One scoring step from plain frequency on the noise-contrastive objective. There the
    expected curvature is the contexts' covariance times the count, whatever the noise,
    so over evened contexts the step is their sum over the count. Rare words get zeros.
    """
    return (sums / (counts[:, None] + PRIOR) * (counts[:, None] >= LEAST)).astype("f4")


def context_ids(words: list[bytes], ids: np.ndarray) -> np.ndarray:
    """What stands before each token: the end before the first; words outside the vocabulary by their endings."""
    before = ids.astype(np.int64)
    for at in np.flatnonzero(ids == OUTCOMES - 1):
        before[at] = OUTCOMES + zlib.crc32(words[at][-2:]) % ENDINGS
    return np.concatenate((before[-1:], before[:-1]))


def packed_counts(counts: np.ndarray) -> bytes:
    """Counts in few bytes: most are 0, and Spark hands thousands of such rows to a worker at once."""
    return zlib.compress(counts.astype("<u8").tobytes(), 1)


def unpacked_counts(row: bytes) -> np.ndarray:
    """The counts that :func:`packed_counts` got."""
    return np.frombuffer(zlib.decompress(row), "<u8")


def score_texts(docs: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of all texts, learned from the rows where ``is_training`` holds.

    Returns the id column, ``n_tokens`` (words and the end), ``n_known`` (tokens met in
    training), ``train_tokens``, ``base_score`` (each token by its own frequency, one
    added to each count and one unknown word assumed) and ``score`` (the model). Null
    and empty texts hold only the end. Repeated rows are scored each. Without training
    rows every word is unknown.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    training = docs.where(is_training).select(text_col)

    def counted(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts: Counter[bytes] = Counter()
        for (text,) in rows:
            counts.update(tokens(text))
            if len(counts) > 500_000:
                yield from counts.items()
                counts.clear()
        yield from counts.items()

    counts = scratch.table(
        map_batches(training, counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    )
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = [(bytes(row.word), row.n) for row in counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).collect()]
    place = spark.sparkContext.broadcast({word: at for at, (word, _) in enumerate(top)})
    held = len(top)

    def outcomes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Places among the held words (``held`` for others), and outcomes of the model."""
        places = np.fromiter(map(place.value.get, words, repeat(held)), np.int64, len(words))
        return places, np.where(places < held, np.minimum(places, OUTCOMES - 1), OUTCOMES - 1)

    def gathered(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Per context, the counts of outcomes after it; and per word outside the joint training, the contexts before it."""
        pairs = np.zeros((OUTCOMES + ENDINGS) * OUTCOMES, np.uint32)
        before: dict[bytes, list[int]] = defaultdict(list)
        cells: list[np.ndarray] = []
        size = 0
        for (text,) in rows:
            words = tokens(text)
            ids = outcomes(words)[1]
            contexts = context_ids(words, ids)
            cells.append(contexts * OUTCOMES + ids)
            others = np.flatnonzero(ids == OUTCOMES - 1)
            for at, context in zip(others.tolist(), contexts[others].tolist(), strict=True):
                before[words[at]].append(context)
            size += len(words)
            if size >= GATHERED:
                np.add.at(pairs, np.concatenate(cells), np.uint32(1))
                yield from ((None, word, np.array(found, "<u2").tobytes()) for word, found in before.items())
                before.clear()
                cells, size = [], 0
        if cells:
            np.add.at(pairs, np.concatenate(cells), np.uint32(1))
        yield from ((None, word, np.array(found, "<u2").tobytes()) for word, found in before.items())
        for context, row in enumerate(pairs.reshape(-1, OUTCOMES)):
            if row.any():
                yield context, None, packed_counts(row)

    def summed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for context, group in groupby(rows, key=itemgetter(0)):
            sums = np.zeros(OUTCOMES, "<u8")
            for _, row in group:
                sums += unpacked_counts(row)
            yield context, packed_counts(sums)

    seen = scratch.table(map_batches(training, gathered, "context int, word binary, row binary"))
    by_context = seen.where("word is null").select("context", "row").repartition("context").sortWithinPartitions("context")
    pairs = np.zeros((OUTCOMES + ENDINGS, OUTCOMES), np.uint64)
    for row in map_batches(by_context, summed, "context int, row binary").collect():
        pairs[row.context] = unpacked_counts(row.row)
    likely_outcomes, contexts = train(pairs)
    model = spark.sparkContext.broadcast(likely_outcomes)
    even = spark.sparkContext.broadcast(even_contexts(contexts, pairs[:, -1].astype(float)))

    def trained(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Counts and vectors of words, and last what they add to the total after each context."""
        totals = np.zeros(len(even.value))
        for names, sizes, sums in context_sums(rows, even.value):
            vectors = word_vectors(sizes, sums)
            totals += np.exp(even.value @ vectors.T) @ (sizes + 1.0)
            for name, n, vector in zip(names, sizes.tolist(), vectors, strict=True):
                yield name, n, vector.tobytes() if n >= LEAST else None, None
        yield None, None, None, totals

    by_word = seen.where("word is not null").select("word", "row").repartition("word").sortWithinPartitions("word")
    others = scratch.table(map_batches(by_word, trained, "word binary, n long, vector binary, totals array<double>"))
    # One unknown word takes part in every total.
    totals = np.ones(len(contexts))
    for row in others.select(F.posexplode("totals").alias("context", "total")).groupBy("context").agg(F.sum("total")).collect():
        totals[row[0]] += row[1]
    vectors = np.zeros((held + 1, contexts.shape[1]), "f4")
    frequent = others.where("vector is not null").orderBy(F.desc("n"), "word").limit(HELD_WORDS).select("word", "vector").toArrow()
    for word, vector in zip(*(column.to_pylist() for column in frequent.columns), strict=True):
        if word in place.value:
            vectors[place.value[word]] = np.frombuffer(vector, "f4")
    top_vectors, log_totals = (spark.sparkContext.broadcast(x) for x in (vectors, np.log10(totals)))
    top_logs = spark.sparkContext.broadcast(np.log10(np.array([n for _, n in top] + [0], float) + 1))

    def scored(rows: Iterator[tuple]) -> Iterator[tuple]:
        task = TaskContext.get().partitionId()
        for at, (doc_id, text) in enumerate(rows):
            words = tokens(text)
            places, ids = outcomes(words)
            before, logs, outside = context_ids(words, ids), top_logs.value[places], ids == OUTCOMES - 1
            likely = float(model.value[before, ids].sum(dtype=float))
            near = np.einsum("ij,ij->", even.value[before[outside]], top_vectors.value[places[outside]], dtype=float)
            likely += float((logs[outside] - log_totals.value[before[outside]]).sum()) + float(near) / math.log(10)
            rare = np.flatnonzero(places == held)
            yield (
                task << 33 | at, doc_id, len(words), len(words) - len(rare), float(logs.sum()), likely,
                [words[i] for i in rare], before[rare].astype("i4"),
            )

    def closeness(rows: Iterator[tuple]) -> Iterator[tuple]:
        """What the vectors of a context and a word add to the word's log probability."""
        nothing = bytes(4 * even.value.shape[1])
        while block := list(islice(rows, BLOCK)):
            places, before, counts, found = zip(*block, strict=True)
            own = np.frombuffer(b"".join(vector or nothing for vector in found), "f4").reshape(len(block), -1)
            near = np.einsum("ij,ij->i", even.value[list(before)], own) / math.log(10)
            yield from zip(places, np.log10(np.array(counts) + 1.0).tolist(), near.tolist(), strict=True)

    kind = docs.schema[id_col].dataType.simpleString()
    parts = scratch.table(map_batches(
        docs.select(id_col, text_col), scored,
        f"at long, `{id_col}` {kind}, n_tokens long, n_held long, logs double, likely double, rare array<binary>, before array<int>",
    ))
    met = parts.select("at", F.explode(F.arrays_zip("rare", "before")).alias("token"))
    known = met.select("at", "token.before", F.col("token.rare").alias("word")).join(others.select("word", "n", "vector"), "word")
    rare = (
        map_batches(known.select("at", "before", "n", "vector"), closeness, "at long, logs double, near double")
        .groupBy("at").agg(F.count("*").alias("n_rare"), F.sum("logs").alias("rare_logs"), F.sum("near").alias("near"))
    )
    missing = {"n_rare": 0, "rare_logs": 0.0, "near": 0.0}
    return scratch.finish(parts.drop("rare", "before").join(rare, "at", "left").fillna(missing).select(
        id_col, "n_tokens", (F.col("n_held") + F.col("n_rare")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("rare_logs") - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("likely") + F.col("rare_logs") + F.col("near")).alias("score"),
    ))
