"""Finds near copies of documents by compressed MinHash sketches, confirmed on the whole sets of word shingles.

Each shingle hash falls in one of 128 buckets, and a bucket keeps of its smallest hash only
the number of leading zeros and ten bits after them: a register of two bytes. Documents meet
where all five registers of a band agree. The share of equal registers, less those expected
to agree by chance, estimates the similarity, and pairs that may be similar enough are
confirmed on their whole sets.

With 25 bands, a pair of similarity 0.85 is missed about once in two million pairs, and a
more similar one less often.

Large families of near copies would make all their pairs meet. So each document is first
compared with one that it meets, and later only documents of different families are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from itertools import compress, groupby, islice
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import Scratch, map_batches, small_enough
from courtline.llm.shingle_join import ROW, components, shingles, with_row_keys

REGISTERS, BAND = 128, 5
BANDS = REGISTERS // BAND
#: Bits of a hash after its bucket, and of those that a register keeps after the leading zeros.
TAIL, MANTISSA = 57, 10
#: How far below the wanted similarity an estimate may lie, in standard deviations, for the pair to be confirmed.
SLACK = 5
#: Documents of a meeting place that are compared in one step.
BLOCK = 500
#: Pairs whose sketches are compared at once.
STEP = 20_000
#: So many pairs of two blocks are confirmed one by one, and more at once, with so many shingles at a time.
FEW, COLUMNS = 100, 4096

#: Where an empty bucket looks for a register to borrow: the same order for all documents.
_rng = np.random.default_rng(17)
BORROW = np.stack([_rng.permutation(REGISTERS) for _ in range(REGISTERS)])
#: Numbers that turn a band's registers into one 64-bit code.
BAND_CODES = _rng.integers(1, 2**63, BAND, np.uint64) * np.uint64(2) + np.uint64(1)


def sketch(found: np.ndarray) -> np.ndarray:
    """The registers of a set of ascending 64-bit hashes; empty buckets borrow a full one's, so none stays empty."""
    bucket = (found >> np.uint64(TAIL)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    tail = found[first] & np.uint64((1 << TAIL) - 1)
    # The exponent of a double counts leading zeros, and the top of its fraction is the bits after them.
    bits = (tail.astype(np.float64) + 0.5).view(np.uint64)
    exponent = (bits >> np.uint64(52)).astype(np.int64) - 1022
    kept = (bits >> np.uint64(52 - MANTISSA)) & np.uint64((1 << MANTISSA) - 1)
    full = np.full(REGISTERS, -1)
    full[bucket[first]] = ((TAIL + 1 - exponent) << MANTISSA) | kept.astype(np.int64)
    if len(first) < REGISTERS:
        empty = np.flatnonzero(full < 0)
        full[empty] = full[BORROW[empty, (full[BORROW[empty]] >= 0).argmax(axis=1)]]
    return full.astype("<u2")


def chance(sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The share of registers in which two sets without a common member agree.

    A bucket's smallest hash is nearly exponential with as many members as the bucket
    has. Within one octave of values, all registers have the same width.
    """
    a, b = (np.maximum(n / REGISTERS, 1.0)[..., None] for n in (sizes, others))
    high = 0.5 ** np.arange(32)
    width = high / 2 / (1 << MANTISSA)
    both = a + b
    return (a * b * width / both * (np.exp(-both * high / 2) - np.exp(-both * high))).sum(axis=-1)


def lowest_estimate(percent: int) -> float:
    """The estimate that a pair of the wanted similarity practically always reaches."""
    wanted = percent / 100
    return wanted - SLACK * (wanted * (1 - wanted) / REGISTERS) ** 0.5


def similarity(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The estimated similarity of each pair of sketches, corrected for registers that agree by chance."""
    equal = (left == right).mean(axis=1)
    by_chance = chance(sizes, others)
    # Sizes alone bound the similarity by the smaller over the larger.
    return np.minimum((equal - by_chance) / (1 - by_chance), np.minimum(sizes, others) / np.maximum(sizes, others))


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two whole sets, in ascending order, have a similarity of ``percent`` / 100 or more."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many members each set of ``a`` shares with each of ``b``, by products of 0-1 matrices."""
    flat = [np.concatenate(sets) for sets in (a, b)]
    common = np.intersect1d(*map(np.unique, flat), assume_unique=True)
    found = np.zeros((len(a), len(b)), np.int64)
    if not len(common):
        return found
    marks = []
    for values, sets in zip(flat, (a, b), strict=True):
        column = np.minimum(np.searchsorted(common, values), len(common) - 1)
        row = np.repeat(np.arange(len(sets)), list(map(len, sets)))[common[column] == values]
        column = column[common[column] == values]
        order = np.argsort(column)
        marks.append((row[order], column[order]))
    for start in range(0, len(common), COLUMNS):
        halves = []
        for (row, column), sets in zip(marks, (a, b), strict=True):
            own = slice(*np.searchsorted(column, (start, start + COLUMNS)))
            half = np.zeros((len(sets), COLUMNS), np.float32)
            half[row[own], column[own] - start] = 1
            halves.append(half)
        found += (halves[0] @ halves[1].T).astype(np.int64)
    return found


class Side:
    """Documents of one block: ids, families, sizes, sketches, the codes of their bands, and whole sets."""

    def __init__(self, rows: list[tuple]) -> None:
        ids, self.families, sizes, registers, members = map(list, zip(*rows, strict=True))
        self.ids, self.sizes = ids, np.array(sizes)
        self.registers = np.frombuffer(b"".join(registers), "<u2").reshape(-1, REGISTERS)
        self.bands = self.registers[:, : BANDS * BAND].reshape(-1, BANDS, BAND) @ BAND_CODES
        self.members = [np.frombuffer(x, np.uint64) for x in members]


def promising(a: Side, b: Side, band: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which documents of two blocks may be similar, the likeliest first, if this is their first common band."""
    fresh = np.not_equal.outer(np.array(a.families), np.array(b.families))
    if a is b:
        fresh &= np.tri(len(a.ids), k=-1, dtype=bool).T
    for earlier in range(band):
        if not fresh.any():
            break
        fresh &= np.not_equal.outer(a.bands[:, earlier], b.bands[:, earlier])
    left, right = np.nonzero(fresh)
    found = [(left[:0], right[:0], np.empty(0))]
    for start in range(0, len(left), STEP):
        i, j = left[start : start + STEP], right[start : start + STEP]
        estimate = similarity(a.registers[i], b.registers[j], a.sizes[i], b.sizes[j])
        fit = estimate >= lowest_estimate(percent)
        found.append((i[fit], j[fit], estimate[fit]))
    left, right, estimate = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort(-estimate, kind="stable")
    return left[order], right[order]


def joining_links(a: Side, b: Side, band: int, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join families of the two blocks, which may be one and the same.

    A link between families that others join already is left out, so there are fewer links
    than documents. A pair that meets in several places is compared at its first common band.
    """
    left, right = promising(a, b, band, percent)
    if len(left) > FEW:
        (rows, i), (columns, j) = (np.unique(side, return_inverse=True) for side in (left, right))
        shared = overlaps([a.members[row] for row in rows], [b.members[column] for column in columns])[i, j]
        fit = 100 * shared >= percent * (a.sizes[left] + b.sizes[right] - shared)
    else:
        fit = [linked(a.members[i], b.members[j], percent) for i, j in zip(left, right, strict=True)]
    joined: dict[int, int] = {}

    def root(family: int) -> int:
        while family in joined:
            family = joined[family]
        return family

    for i, j in zip(*(list(compress(side.tolist(), fit)) for side in (left, right)), strict=True):
        own, other = root(a.families[i]), root(b.families[j])
        if own != other:
            joined[max(own, other)] = min(own, other)
            yield a.ids[i], b.ids[j]


def near_copies(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: its id, ``n_shingles``, ``component_id`` (the smallest id that it reaches over links) and ``kept``.

    Two texts link when their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more; a text with fewer words has one shingle of them all. One row
    of each group of linked rows is kept: the one with the smallest id.

    Texts without words, and null ones, link with nothing. Rows that repeat an id keep
    their own texts' links, and all those with the smallest id of their group are kept.
    Rows without an id take part; a group of only such rows has a null ``component_id``,
    and all of it is kept.
    """
    scratch = Scratch(docs.sparkSession)
    rows = scratch.table(with_row_keys(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))))
    texts = rows.select(F.col(ROW).alias("id"), F.coalesce("text", F.lit("")).alias("text"))

    def described(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row, text in rows:
            found = shingles(text, words)
            known = (md5(found.tobytes()).digest(), sketch(found).tobytes()) if len(found) else (None, None)
            yield row, len(found), *known

    all_rows = scratch.table(map_batches(texts, described, "id long, n long, class binary, registers binary"))
    # One row stands for each class of equal sets.
    firsts = all_rows.where("n > 0").groupBy("class").agg(F.min("id").alias("id"))
    classes = scratch.table(all_rows.join(firsts.select("id"), "id", "semi"))

    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring("registers", i * 2 * BAND + 1, F.lit(2 * BAND))),
    )
    meeting = classes.select("id", F.posexplode(bands).alias("band", "place"))
    places = meeting.groupBy("place").agg(F.count("*").alias("n"), F.min("id").alias("center")).where("n > 1")
    met = scratch.table(meeting.join(places.select("place", "center"), "place"))

    def whole(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row, text in rows:
            found = shingles(text, words)
            yield row, len(found), sketch(found).tobytes(), found.tobytes()

    def sets_of(ids: DataFrame) -> DataFrame:
        """Sizes, sketches and whole sets of the rows with these ids."""
        chosen = texts.join(small_enough(scratch.table(ids.distinct())), "id")
        return scratch.table(map_batches(chosen, whole, "id long, n long, registers binary, members binary"))

    def estimated(rows: Iterator[tuple]) -> Iterator[tuple]:
        while held := list(islice(rows, STEP)):
            a, b, n_a, own, n_b, other = zip(*held, strict=True)
            own, other = (np.frombuffer(b"".join(x), "<u2").reshape(-1, REGISTERS) for x in (own, other))
            fit = similarity(own, other, np.array(n_a), np.array(n_b)) >= lowest_estimate(percent)
            yield from compress(zip(a, b, strict=True), fit)

    def confirmed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, *members in rows:
            if linked(*(np.frombuffer(x, np.uint64) for x in members), percent):
                yield a, b

    def beside(pairs: DataFrame, facts: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` with the facts of both."""
        for x in "ab":
            pairs = pairs.join(facts.select(F.col("id").alias(x), *(F.col(c).alias(c + x) for c in facts.columns[1:])), x)
        return pairs.select("a", "b", *(c + x for x in "ab" for c in facts.columns[1:]))

    # One link a document: to the first center among its places, which the members of a family mostly share.
    near = met.where("id <> center").groupBy("id").agg(F.min("center").alias("a")).select("a", F.col("id").alias("b"))
    near = scratch.table(map_batches(beside(near, classes.select("id", "n", "registers")), estimated, "a long, b long"))
    sets = sets_of(near.select(F.explode(F.array("a", "b")).alias("id")))
    links = scratch.table(map_batches(beside(near, sets.select("id", "members")), confirmed, "a long, b long"))

    # A document's family is the center it links to, or that center's own. Finer families than
    # there are only mean more comparisons, so the links need not be followed to their ends.
    up = links.select(F.col("b").alias("id"), F.col("a").alias("center"))
    above = links.select(F.col("b").alias("center"), F.col("a").alias("top"))
    family = scratch.table(up.join(above, "center", "left").select("id", F.coalesce("top", "center").alias("family")))
    members = scratch.table(
        met.drop("center").join(family, "id", "left").select("place", "band", "id", F.coalesce("family", "id").alias("family"))
    )
    cells = scratch.table(_cells(members))
    joining = scratch.table(_between_families(cells, sets_of(cells.select("id")), percent))
    component = components(links.union(joining))

    of_class = classes.select("class", "id").join(component, "id", "left").select(
        "class", F.coalesce("component", "id").alias("component")
    )
    placed = scratch.table(
        all_rows.select("id", "n", "class").join(of_class, "class", "left")
        .select(F.col("id").alias(ROW), "n", F.coalesce("component", "id").alias("component"))
        .join(rows.select(ROW, "id"), ROW)
    )
    least = scratch.table(placed.groupBy("component").agg(F.min("id").alias("component_id")))
    return scratch.finish(placed.join(small_enough(least), "component").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    ))


#: What tells cells apart: a place, its band, and the two blocks that meet.
CELL = ("place", "band", "low", "high")


def _cells(members: DataFrame) -> DataFrame:
    """The members of places where several families meet, dealt into pairs of blocks to compare.

    The largest family of a place needs no comparison with itself, however large. The
    others are dealt into blocks, and each pair of blocks is a cell of its own, so a
    popular place becomes many tasks of bounded size.
    """
    sizes = members.groupBy("place", "family").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("place").agg(
        F.sum("n").alias("all"), F.max(F.struct("n", "family")).alias("main"), F.count("*").alias("families")
    ).where("families > 1")

    def blocks(n):
        return F.ceil(n / BLOCK).cast("int")

    mixed = mixed.select(
        "place", F.col("main.family").alias("main"), blocks(F.col("main.n")).alias("inner"),
        blocks(F.col("all") - F.col("main.n")).alias("outer"),
    )
    dealt = members.join(mixed, "place").withColumn("is_main", F.col("family") == F.col("main"))
    own = F.pmod(F.xxhash64("id"), F.when(F.col("is_main"), F.col("inner")).otherwise(F.col("outer"))).cast("int")
    # Outer blocks are numbered from 0 and meet each other and themselves; inner ones follow and meet outer ones only.
    dealt = dealt.withColumn("own", F.when(F.col("is_main"), F.col("outer") + own).otherwise(own))
    outer = F.sequence(F.lit(0), F.col("outer") - 1)
    inner = F.transform(F.sequence(F.lit(0), F.col("inner") - 1), lambda i: i + F.col("outer"))
    partners = F.when(F.col("is_main"), outer).otherwise(F.concat(outer, inner))
    return dealt.select("place", "band", "id", "family", "own", F.explode(partners).alias("other")).select(
        "place", "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "family"
    )


def _between_families(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join the families which meet in each cell."""
    def paired(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, band, low, high), cell in groupby(rows, key=itemgetter(0, 1, 2, 3)):
            sides: dict[int, list[tuple]] = {}
            for row in cell:
                sides.setdefault(row[4], []).append(row[5:])
            if low in sides and high in sides:
                first = Side(sides[low])
                yield from joining_links(first, first if low == high else Side(sides[high]), band, percent)

    joined = cells.join(sets, "id").select(*CELL, "own", "id", "family", "n", "registers", "members")
    return map_batches(joined.repartition(*CELL).sortWithinPartitions(*CELL), paired, "a long, b long")
