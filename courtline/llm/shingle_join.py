"""Joins documents whose sets of word shingles have a high Jaccard similarity, without losing a pair.

Two sets that are similar enough must share a shingle among the first few of each, in
any common order (prefix filtering). Documents meet at those shingles. There an R-tree
over count vectors decides which of them can be similar at all: shingles are hashed
into groups, each document is the point of its group counts, and the sum of coordinate
minima bounds the overlap of two documents, or of all documents below two nodes. The
surviving pairs meet the same bound over finer groups, and what is left is verified on
the whole sets.

Large families of near copies would make all their pairs survive. So documents that
share two neighbouring ones of their smallest shingles are linked to the first of them
and verified before all others, and later only pairs from different families count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from hashlib import md5
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.common import Scratch, map_batches, small_enough

#: Groups that shingles are hashed into: the dimensions of the R-tree.
GROUPS = 32
#: Groups of the counts that travel with each document; the R-tree adds them up to fewer.
FINE_GROUPS = 128
#: Documents in a leaf of the R-tree.
LEAF = 32
#: Smallest shingles per document that tell which ones are frequent, and how many of them find families, each with the next.
SMALLEST, FIRST = 16, 8
#: Pairs and groups of documents that a task remembers, so as not to compare them again.
REMEMBERED = 200_000
#: A shingle among the smallest of more than this share of all documents comes last in the order.
FREQUENT = 0.001
#: Column that tells rows apart, whatever their ids are.
ROW = "_row"

_rng = np.random.default_rng(11)
BYTE_CODES = _rng.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
STEP, BACK = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
WORD_CODES = _rng.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def shingles(text: str, size: int) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``size`` words, in ascending order.

    A to Z count as lower case; words are runs without ASCII white space. A text with
    fewer words gives one shingle of them all, a text without words none.
    """
    data = np.frombuffer(text.encode().lower(), np.uint8)
    edges = np.diff(np.concatenate(([True], IS_SPACE[data], [True])).astype(np.int8))
    starts, stops = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    if not len(starts):
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(len(data), STEP))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(BYTE_CODES[data] * powers)))
        inverse = np.cumprod(np.full(len(data), BACK))
        word = (sums[stops] - sums[starts]) * inverse[starts]
        word ^= word >> np.uint64(32)
        width = min(size, len(word))
        count = len(word) - width + 1
        found = reduce(np.add, (word[k : k + count] * WORD_CODES[k % 64] for k in range(width)))
        found = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return np.unique(found ^ (found >> np.uint64(32)))


def prefix_length(size: int, percent: int) -> int:
    """How many first shingles of a set must hold one that every similar set shares."""
    return size - -(-percent * size // 100) + 1


class Node:
    """A node of the R-tree: the upper corner of its points, their smallest set, and children or members."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, families: np.ndarray, members: np.ndarray) -> None:
        own = points[members]
        self.corner, self.least, self.members = own.max(axis=0).astype(np.int64), int(sizes[members].min()), members
        first = families[members[0]]
        self.family = first if (families[members] == first).all() else None
        self.children: list[Node] = []
        if len(members) > LEAF and self.family is None:
            spread = np.ptp(own, axis=0)
            axis = int(spread.argmax())
            order = members[np.argsort(own[:, axis] if spread[axis] else families[members], kind="stable")]
            self.children = [Node(points, sizes, families, half) for half in np.array_split(order, 2)]


def group_counts(found: np.ndarray) -> bytes:
    """How many of a set's hashes fall in each group, in the narrowest numbers that hold them."""
    counts = np.bincount(found & (FINE_GROUPS - 1), minlength=FINE_GROUPS)
    return counts.astype("<u1" if counts.max() < 256 else "<u4").tobytes()


def as_points(counts: Sequence[bytes]) -> np.ndarray:
    """One row of group counts per document."""
    return np.stack([np.frombuffer(row, f"<u{len(row) // FINE_GROUPS}") for row in counts])


def similar_points(
    fine: np.ndarray, sizes: np.ndarray, families: np.ndarray, percent: int
) -> Iterator[tuple[int, int]]:
    """Pairs from different families whose group counts allow the similarity.

    The tree compares sums of several groups, and the pairs it leaves meet the counts themselves.
    """
    points = fine.reshape(len(fine), -1, GROUPS).sum(axis=1, dtype=np.uint32)
    root = Node(points, sizes, families, np.arange(len(points)))
    todo = [(root, root)]
    while todo:
        a, b = todo.pop()
        if a.family is not None and a.family == b.family:
            continue
        # Similarity p/100 needs an overlap of p / (100 + p) of both sizes together.
        if (100 + percent) * int(np.minimum(a.corner, b.corner).sum()) < percent * (a.least + b.least):
            continue
        if a.children or b.children:
            if a is b:
                left, right = a.children
                todo += [(left, left), (left, right), (right, right)]
            elif a.children and (len(a.members) >= len(b.members) or not b.children):
                todo += [(child, b) for child in a.children]
            else:
                todo += [(a, child) for child in b.children]
            continue
        for part in np.array_split(a.members, -(-len(a.members) // LEAF)):
            for other in np.array_split(b.members, -(-len(b.members) // 512)):
                shared = np.minimum(points[part][:, None], points[other]).sum(axis=2, dtype=np.int64)
                fit = (100 + percent) * shared >= percent * (sizes[part][:, None] + sizes[other])
                fit &= families[part][:, None] != families[other]
                if a is b:
                    fit &= part[:, None] < other
                i, j = np.nonzero(fit)
                left, right = part[i], other[j]
                shared = np.minimum(fine[left], fine[right]).sum(axis=1, dtype=np.int64)
                fit = (100 + percent) * shared >= percent * (sizes[left] + sizes[right])
                yield from zip(left[fit].tolist(), right[fit].tolist(), strict=True)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that it reaches over links ``(a, b)``, for all ids in links.

    Each round ties every id's larger neighbours to its smallest one, then its smaller
    ones, until the links are stars. Rounds grow with the logarithm of a component's
    size, and nothing gathers a whole component.
    """
    scratch = Scratch(links.sparkSession)
    edges = scratch.table(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = scratch.table(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        new = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if new == state:
            break
        state = new
    return scratch.finish(
        edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
    )


def fine_counts(found: np.ndarray) -> bytes:
    """Counts of a set's hashes in about a third as many groups as it has members, 255 at most."""
    groups = max(GROUPS, 1 << (len(found) // 4).bit_length())
    return np.minimum(np.bincount(found & (groups - 1), minlength=groups), 255).astype(np.uint8).tobytes()


def most_shared(a: bytes, b: bytes) -> float:
    """How many members two sets share at most, by their fine counts; the finer one is folded to the other's groups."""
    left, right = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    if left.max() == 255 or right.max() == 255:
        return float("inf")
    groups = min(len(left), len(right))
    folded = (counts.reshape(-1, groups).sum(axis=0, dtype=np.int64) for counts in (left, right))
    return int(np.minimum(*folded).sum())


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are similar enough.

    The fine counts go first: they take a tenth of the room of the sets, which only move for pairs that pass.
    """

    def possible(rows: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, n_a, fine_a, n_b, fine_b in rows:
            if (100 + percent) * most_shared(fine_a, fine_b) >= percent * (n_a + n_b):
                yield a, b

    left, right = (sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("fine").alias(f"fine_{x}")) for x in "ab")
    counted = pairs.join(left, "a").join(right, "b").select("a", "b", "n_a", "fine_a", "n_b", "fine_b")
    left, right = (sets.select(F.col("id").alias(x), F.col("set").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (
        map_batches(counted, possible, "a long, b long").join(left, "a").join(right, "b")
        .select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("both"))
        .where(100 * F.col("shared") >= percent * (F.col("both") - F.col("shared")))
        .select("a", "b")
    )


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: its id, ``n_shingles``, and ``component_id``, the smallest id that it reaches over links.

    Links are those of :func:`similar_rows`. Rows that repeat an id, or have none, keep
    their own texts' links. A row that reaches no id has a null component.
    """
    scratch = Scratch(docs.sparkSession)
    rows = scratch.table(with_row_keys(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))))
    groups = scratch.table(similar_rows(rows, words, percent).join(rows.select(ROW, "id"), ROW))
    # Written, so that the join need not gather a large component as the aggregate does.
    least = scratch.table(groups.groupBy("component").agg(F.min("id").cast("long").alias("component_id")))
    return scratch.finish(groups.join(small_enough(least), "component").select(F.col("id").alias(id_col), "n_shingles", "component_id"))


def without_near_copies(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The row with the smallest id of each group of linked rows, and all rows without a link.

    Links are those of :func:`similar_rows`. Rows without an id come after the others.
    """
    scratch = Scratch(docs.sparkSession)
    rows = scratch.table(with_row_keys(docs))
    groups = similar_rows(rows, words, percent, text_col).join(rows.select(ROW, F.col(id_col).alias("id")), ROW)
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", ROW))[ROW].alias(ROW))
    return scratch.finish(rows.join(first.select(ROW), ROW, "semi").select(*docs.columns))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The rows with a number each, which is stable only once they are written."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def first_pairs(classes: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of documents that are likely similar, at most ``FIRST`` for each ``a``.

    One shingle is often common to unlike texts, two neighbouring ones of the smallest
    hardly ever. All documents that share such two pair with the one of the smallest id.
    """
    two = F.transform(F.slice("smallest", 1, FIRST), lambda token, at: F.xxhash64(token, F.get("smallest", at + 1)))
    keys = classes.select("id", F.explode(two).alias("key"))
    centers = keys.groupBy("key").agg(F.min("id").alias("center"), F.count("*").alias("n")).where("n > 1")
    near = keys.join(centers, "key").where("id <> center")
    return near.select(F.col("id").alias("a"), F.col("center").alias("b")).distinct()


def similar_rows(rows: DataFrame, words: int, percent: int, text_col: str = "text") -> DataFrame:
    """Per row: its key, ``n_shingles``, and ``component``, the smallest key that it reaches over links.

    Two texts link when their sets of ``words``-word shingles have a Jaccard similarity
    of ``percent`` / 100 or more. Equal sets form one class, which is compared once.
    Texts without words, and null ones, link with nothing.
    """
    texts = rows.select(F.col(ROW).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    scratch = Scratch(rows.sparkSession)

    def described(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = shingles(text, words)
            key = md5(found.tobytes()).digest() if len(found) else None
            yield doc_id, len(found), key, found[:SMALLEST].view(np.int64)

    all_docs = scratch.table(map_batches(texts, described, "id long, n int, class binary, smallest array<long>"))
    # One id stands for each class of equal sets.
    classes = scratch.table(
        all_docs.where("n > 0").groupBy("class").agg(F.min("id").alias("id"), F.first("smallest").alias("smallest"))
    )
    tokens = classes.select(F.explode("smallest").alias("token"))
    # Each document has few of these, so few of them can pass a fixed share of all documents.
    limit = max(20, int(FREQUENT * classes.count()))
    frequent = tokens.groupBy("token").agg(F.count("*").alias("n")).where(F.col("n") > limit).select("token").collect()
    common = rows.sparkSession.sparkContext.broadcast(np.array([row.token for row in frequent], np.int64))

    def whole(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = shingles(text, words).view(np.int64)
            yield doc_id, len(found), fine_counts(found), found

    def checked(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar by their whole sets."""
        ids = scratch.table(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        chosen = texts.join(small_enough(ids), "id")
        sets = scratch.table(map_batches(chosen, whole, "id long, n int, fine binary, set array<long>"))
        return scratch.table(verified(pairs, sets, percent))

    links = checked(scratch.table(first_pairs(classes)))
    family = components(links)

    def ordered(rows: Iterator[tuple]) -> Iterator[tuple]:
        """The group counts, and the prefix of the set with frequent shingles last."""
        for doc_id, text in rows:
            found = shingles(text, words).view(np.int64)
            if len(found):
                late = np.isin(found, common.value)
                prefix = np.concatenate((found[~late], found[late]))[: prefix_length(len(found), percent)]
                yield doc_id, len(found), group_counts(found), prefix

    points = scratch.table(
        map_batches(texts, ordered, "id long, n int, counts binary, prefix array<long>")
        .join(classes.select("id"), "id", "semi")
        .join(family, "id", "left").withColumn("family", F.coalesce("component", "id")).drop("component")
    )
    in_group = Window.partitionBy("token")
    meeting = scratch.table(
        points.select("id", "family", F.explode("prefix").alias("token"))
        .withColumn("low", F.min("family").over(in_group)).withColumn("high", F.max("family").over(in_group))
        .where("low <> high").select("token", "id")
    )

    def paired(rows: Iterator[tuple]) -> Iterator[tuple]:
        met: set[bytes] = set()
        given: set[tuple[int, int]] = set()
        for _, group in groupby(rows, key=itemgetter(0)):
            _, ids, sizes, counts, families = zip(*group, strict=True)
            # A passage makes the same documents meet at each of its shingles.
            company = md5(np.array(ids).tobytes()).digest()
            if company in met:
                continue
            if len(met) >= REMEMBERED:
                met.clear()
            met.add(company)
            for i, j in similar_points(as_points(counts), np.array(sizes), np.array(families), percent):
                pair = max(ids[i], ids[j]), min(ids[i], ids[j])
                if pair not in given:
                    if len(given) >= REMEMBERED:
                        given.clear()
                    given.add(pair)
                    yield pair

    placed = meeting.join(points.drop("prefix"), "id").select("token", "id", "n", "counts", "family")
    candidates = map_batches(placed.repartition("token").sortWithinPartitions("token", "id"), paired, "a long, b long")
    component = components(links.union(checked(scratch.table(candidates.where("a <> b").distinct()))))
    of_class = classes.select("class", "id").join(component, "id", "left").select(
        "class", F.coalesce("component", "id").alias("component_id")
    )
    return scratch.finish(all_docs.join(of_class, "class", "left").select(
        F.col("id").alias(ROW), F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component"),
    ))
