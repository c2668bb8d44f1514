"""Finds byte strings of a minimum length that occur more than once in a corpus.

Exact, in three steps. Every window of the minimum length is filed under the smallest
hash of the short strings inside it, its anchor: equal windows have equal anchors. Only
the surroundings of anchors that occur more than once go on. Those with one anchor meet
in one place, where a Burrows-Wheeler transform of them is searched: backward extension,
breadth first, gives each common prefix length in increasing order and stops at the
minimum. Suffixes that have none by then share at least that many bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import md5
from itertools import groupby
from operator import itemgetter

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import Scratch, map_batches, small_enough

#: Bytes of a string that can be an anchor.
ANCHOR = 32
#: Bits that number the places in one text.
PLACE_BITS = np.uint64(31)
#: Bytes of surroundings that are transformed at once.
BLOCK_BYTES = 1 << 18
#: No UTF-8 text holds this byte; it ends each piece.
END = 0xFF


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that their order is random."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes (a power of two) from each place, by joining halves."""
    found, size = mixed(data.astype(np.uint64) + np.uint64(1)), 1
    while size < length:
        found, size = mixed(found[:-size] * np.uint64(0xD6E8FEB86659FD93) + found[size:]), 2 * size
    return found


def anchors(text: bytes, length: int) -> list[tuple[int, int, int, int]]:
    """Runs of neighbouring windows of ``length`` bytes with one anchor.

    Each has the anchor's hash, the first and last window's start, and how many anchors
    of that hash the run met in a row: over one in text that repeats itself closely.
    """
    data = np.frombuffer(text, np.uint8)
    windows = len(data) - length + 1
    if windows < 1:
        return []
    hashes = string_hashes(data, ANCHOR)
    # The low bits hold the place, so that the leftmost of equal strings is the anchor.
    least, size = hashes >> PLACE_BITS << PLACE_BITS | np.arange(len(hashes), dtype=np.uint64), 1
    span = length - ANCHOR + 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:windows], least[span - size : span - size + windows])
    moved = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    anchor = hashes[(least[moved] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)]
    new = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    first = moved[new]
    last = np.concatenate((first[1:], [windows])) - 1
    times = np.diff(np.concatenate((new, [len(anchor)])))
    columns = anchor[new].view(np.int64), first, last, times
    return list(zip(*(column.tolist() for column in columns), strict=True))


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Places in the order of the first ``depth`` bytes from each, by doubling sorted ranks."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    key = sliding_window_view(padded, 8)[: len(data)].copy().view(">u8").ravel().astype(np.uint64)
    order = np.argsort(key)
    size = 8
    while True:
        ordered = key[order]
        rank = np.empty(len(data), np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
        if size >= depth or rank[order[-1]] == len(data) - 1:
            return order
        after = np.concatenate((rank[size:] + 1, np.zeros(min(size, len(data)), np.int64)))[: len(data)]
        key = rank * (len(data) + 2) + after
        order = np.argsort(key)
        size *= 2


def shares_prefix(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in order: whether it shares ``length`` bytes or more with the one before.

    Backward extension over the transform, breadth first. An interval of suffixes that
    begin with a string w gives, for each byte c that stands before one of them, the
    interval of cw. Where an interval's end is new, the common prefix there has the
    present length. Whatever is still open at ``length`` is longer.
    """
    n = len(data)
    before = data[order - 1]
    into = np.empty(n, np.int32)  # where the suffix one byte longer stands in the order
    by_byte = np.argsort(before, kind="stable")
    into[by_byte] = np.arange(n)
    # The nearest entries up and down with the same byte before them.
    previous, following = np.full(n, -1, np.int32), np.full(n, n, np.int32)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    following[by_byte[:-1][same]] = by_byte[1:][same]
    open_ = np.ones(n + 1, bool)
    open_[[0, n]] = False
    lows, highs = np.array([0]), np.array([n])  # half-open intervals
    for _ in range(length):
        sizes = highs - lows
        members = np.arange(sizes.sum()) + np.repeat(lows - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
        starts = np.sort(into[members[previous[members] < np.repeat(lows, sizes)]])
        ends = np.sort(into[members[following[members] >= np.repeat(highs, sizes)]]) + 1
        new = open_[ends]
        lows, highs = starts[new], ends[new]
        open_[highs] = False
        if not len(lows):
            break
    return open_[:n]


def repeated_starts(pieces: list[bytes], copies: list[int], length: int) -> list[np.ndarray]:
    """Per piece, the places where a string of ``length`` bytes begins that the pieces hold more than once.

    ``copies`` says how often each piece counts.
    """
    data = np.frombuffer(b"".join(piece + bytes([END]) for piece in pieces), np.uint8)
    sizes = np.array([len(piece) + 1 for piece in pieces])
    order = suffix_order(data, length)
    shared = shares_prefix(data, order, length)
    repeated = np.zeros(len(data), bool)
    repeated[order[shared]] = True
    repeated[order[:-1][shared[1:]]] = True
    repeated |= np.repeat(np.array(copies) > 1, sizes)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    return [
        np.flatnonzero(repeated[low : max(low, high - length)]) for low, high in zip(bounds[:-1], bounds[1:], strict=True)
    ]


def runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Spans that strings of ``length`` bytes from sorted ``starts`` cover, touching ones joined."""
    if not len(starts):
        return []
    cut = np.flatnonzero(starts[1:] > starts[:-1] + length)
    return list(
        zip(starts[np.concatenate(([0], cut + 1))].tolist(), (starts[np.concatenate((cut, [-1]))] + length).tolist(), strict=True)
    )


def text_key(text: str) -> Column:
    """The MD5 digest of a text, 16 bytes."""
    return F.unhex(F.md5(F.col(text).cast("binary")))


def search_blocks(rows: Iterator[tuple], length: int) -> Iterator[tuple]:
    """Rows (anchor, piece, copies), those of one anchor together: the repeated spans inside each piece.

    Whole groups are searched together until they fill a block. A piece that has copies
    and no other company repeats from end to end, which needs no search.
    """
    block: list[tuple] = []
    size = 0
    for _, group in groupby(rows, key=itemgetter(0)):
        held = list(group)
        if len(held) == 1 and held[0][2] > 1:
            anchor, piece, _ = held[0]
            yield anchor, md5(piece).digest(), [(0, len(piece))]
            continue
        held_size = sum(len(row[1]) for row in held)
        if block and size + held_size > BLOCK_BYTES:
            yield from searched(block, length)
            block, size = [], 0
        block += held
        size += held_size
    if block:
        yield from searched(block, length)


def searched(block: list[tuple], length: int) -> Iterator[tuple]:
    anchors_, pieces, copies = zip(*block, strict=True)
    for anchor, piece, starts in zip(anchors_, pieces, repeated_starts(pieces, copies, length), strict=True):
        if len(starts):
            yield anchor, md5(piece).digest(), runs(starts, length)


def repeated_spans(docs: DataFrame, length: int = 200, text_col: str = "text") -> DataFrame:
    """The byte spans that strings of ``length`` bytes cover if they also begin elsewhere, per distinct text.

    Returns ``key`` (see :func:`text_key`) and ``spans``, an array of (start, stop) in
    any order that may overlap; texts without a span are left out. Texts count as UTF-8
    and are judged as they come in. Null texts take no part. Equal texts are copies of
    each other, whatever their ids, and are compared with other texts once.
    """
    texts = docs.where(F.octet_length(text_col) >= length).select(
        text_key(text_col).alias("key"), F.col(text_col).alias("text")
    )

    def filed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in rows:
            for run in anchors(text.encode(), length):
                yield key, *run

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        before = None
        for key, text, near in rows:
            if key != before:  # copies often follow each other, and once is enough
                data = text.encode()
                for run in near:
                    yield key, run["anchor"], run["first"], data[run["first"] : run["last"] + length], run["copies"]
            before = key

    scratch = Scratch(docs.sparkSession)
    found = scratch.table(map_batches(texts, filed, "key binary, anchor long, first int, last int, times int"))
    repeated = found.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor")
    near = scratch.table(
        found.join(repeated, "anchor")
        .groupBy("key", "anchor", "first", "last").agg(F.count("*").alias("copies"))
        .groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "last", "copies")).alias("near"))
    )
    holders = texts.join(small_enough(near.select("key")), "key", "semi")
    pieces = scratch.table(
        map_batches(holders.join(near, "key"), cut, "key binary, anchor long, first int, piece binary, copies long")
    )
    distinct = pieces.groupBy("anchor", "piece").agg(F.sum("copies").alias("copies"))
    spans = map_batches(
        distinct.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "piece", "copies"),
        lambda rows: search_blocks(rows, length),
        "anchor long, digest binary, inside array<struct<start:int,stop:int>>",
    )
    return scratch.finish(
        pieces.select("key", "anchor", "first", F.unhex(F.md5("piece")).alias("digest"))
        .join(spans, ["anchor", "digest"])
        .select("key", "first", F.explode("inside").alias("span"))
        .groupBy("key")
        .agg(F.collect_list(F.struct(
            (F.col("first") + F.col("span.start")).alias("start"), (F.col("first") + F.col("span.stop")).alias("stop")
        )).alias("spans"))
    )


def joined_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    whole: list[tuple[int, int]] = []
    for start, stop in sorted((span["start"], span["stop"]) for span in spans or ()):
        if whole and start <= whole[-1][1]:
            whole[-1] = whole[-1][0], max(stop, whole[-1][1])
        else:
            whole.append((start, stop))
    return whole


def without_repeats(
    docs: DataFrame, length: int = 200, text_col: str = "text", others: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Every row's bytes outside repeated spans.

    Returns the ``others`` columns, ``n_bytes``, ``spans`` (in order, apart from each
    other) and ``kept`` (binary; a cut can fall inside a character). All copies of a
    repeated string go, the first one too. A null text counts as empty.
    """

    def kept(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *carried, text, found in rows:
            data, spans = (text or "").encode(), joined_spans(found)
            stops = [0, *(stop for _, stop in spans)]
            starts = [*(start for start, _ in spans), len(data)]
            yield *carried, len(data), spans, b"".join(data[a:b] for a, b in zip(stops, starts, strict=True))

    found = repeated_spans(docs, length, text_col).withColumnsRenamed({"key": "_key", "spans": "_spans"})
    keys = small_enough(found.select("_key"))
    keyed = docs.select(*others, F.col(text_col).alias("_text"), text_key(text_col).alias("_key"))
    # Only texts with repeats have to move to their spans.
    touched = keyed.join(keys, "_key", "semi").join(found, "_key").select(*others, "_text", "_spans")
    clean = keyed.join(keys, "_key", "anti")
    rows = touched.unionAll(clean.select(*others, "_text", F.lit(None).cast(found.schema["_spans"].dataType)))
    schema = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in others)
    return map_batches(
        rows, kept, f"{schema}, n_bytes long, spans array<struct<start:int,stop:int>>, kept binary"
    )
