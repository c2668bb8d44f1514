"""Packs tokenised documents into training sequences by planning over a histogram of lengths.

Best fit runs over how many pieces there are of each length, never over the
pieces themselves, so the plan has the same size for any corpus. Each piece then
takes its planned place by joining on its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.common import map_batches, remembered, written

#: Words whose ids a worker remembers; beyond it the memory starts anew.
WORD_MEMORY = 800_000
#: str.split() cuts at these, but they are no white space to the tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")


class WordEncoder:
    """Ids of whole texts, put together from the ids of their words.

    It suits tokenizers that drop white space and never join words across it. Each
    distinct word is encoded once.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        known, words = self.known, [[text] if SEPARATORS.search(text) else text.split() for text in texts]
        missing = set().union(*words).difference(known)
        if len(known) + len(missing) > WORD_MEMORY:
            known.clear()
            missing = set().union(*words)
        new = list(missing)
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[word] = array("I", found.ids).tobytes()
        return [b"".join(map(known.__getitem__, parts)) for parts in words]


def word_encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer definition, kept for the packing tasks that follow."""
    return remembered(f"words {zlib.crc32(definition.encode())}", lambda: WordEncoder(definition))


def token_pieces(
    docs: DataFrame,
    definition: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut only where they exceed ``capacity``.

    ``definition`` is the JSON of a tokenizer. A null text counts as empty and still
    gives its end id; repeated rows each give their own pieces. Returns the id
    column, ``piece`` from 0, ``start`` (ids before it), ``length``, ``ids`` (packed
    little-endian unsigned 32-bit), and ``task`` and ``nth``, which number the pieces
    of one length within the task that made them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = word_encoder(shared.value)
        task = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        end = array("I", [end_id]).tobytes()
        for some in batched(rows, 256):
            for (doc_id, _), ids in zip(some, encoder.encode([text or "" for _, text in some]), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    yield doc_id, piece, at // 4, length, part, task, seen[length]
                    seen[length] += 1

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(
        docs.select(id_col, text_col), pieces,
        f"`{id_col}` {kind}, piece int, start long, length long, ids binary, task long, nth long",
    )


def plan_places(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, over counts of lengths.

    Equal sequences stay together as one run, so the plan grows with the number of
    distinct lengths. Returns ranges ``(length, first_rank, count, first_sequence,
    offset)``: the pieces of that length with these ranks take consecutive sequences
    at this offset.
    """
    places = []
    rooms: list[int] = []  # distinct free rooms in ascending order
    runs: dict[int, list[tuple[int, int]]] = {}  # free room -> [(first sequence, sequences)]
    sequences = 0

    def keep(room: int, first: int, count: int) -> None:
        if count and room:
            if room not in runs:
                runs[room] = []
                insort(rooms, room)
            runs[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            each = room // length
            full = min(count, left // each)
            for k in range(each if full else 0):
                places.append((length, rank, full, first, capacity - room + k * length))
                rank += full
            left -= full * each
            keep(room - each * length, first, full)
            first, count = first + full, count - full
            if count and left:  # fewer pieces are left than one more sequence holds
                for k in range(left):
                    places.append((length, rank, 1, first, capacity - room + k * length))
                    rank += 1
                keep(room - left * length, first, 1)
                first, count, left = first + 1, count - 1, 0
            keep(room, first, count)
    return places


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that carry ``length``, ``task`` and ``nth``.

    The driver sees at most one count per length, and the broadcast plan is bounded by
    ``capacity``, not by the corpus. A rank within a length adds the piece's number in
    its task to the counts of earlier tasks, so no task gathers a common length. An
    empty table gives an empty result.
    """
    pieces = written(pieces)
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = counts.select(
        "length", "task",
        (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"),
    )
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = pieces.sparkSession.createDataFrame(
        plan_places(histogram, capacity),
        "length long, first_rank long, count long, first_sequence long, offset long",
    )
    rank = F.col("nth") + F.col("before")
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", rank).drop("nth", "before", "task")
    place = F.broadcast(places.withColumnRenamed("length", "of_length"))
    inside = (
        (F.col("length") == F.col("of_length"))
        & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("first_rank") + F.col("count"))
    )
    return (
        ranked.join(place, inside)
        .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
        .drop("rank", "of_length", "first_rank", "count", "first_sequence")
    )


def packed_documents(docs: DataFrame, definition: str, capacity: int = 2048) -> DataFrame:
    """Every piece's place and a checksum of its ids, without the ids themselves."""
    pieces = token_pieces(docs, definition, capacity)
    placed = place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
