"""Frequent phrases whose words occur together far more often than apart, per language.

Words get ids by frequency. A pair of words is then a cell of a square that is cut into
tiles: where a window of text fills a tile well, its cells are counted by direct address
in a dense array, and all other pairs are sorted and counted as coordinates. Spark sums
the counts of all windows. Frequent pairs are ranked in the same way and take the place of
the left word in the next pass, which counts phrases of three words, and so on.

Only the most frequent words and pairs have ids, so what each task holds is bounded. Others
are named by 63-bit hashes, and a bitmap of fixed size leaves out most pairs that cannot be
frequent because one of their parts is not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from courtline.llm.common import Scratch, batch_rows, ship_package
from courtline.llm.shingle_join import BACK, BYTE_CODES, STEP

#: Units with an id, and the side of a tile; a tile is counted densely when it holds so many pairs of a window.
RANKED, TILE, FULL = 1 << 16, 1 << 10, 1 << 16
TILES = RANKED // TILE
#: Bytes of text that are split at once, and pairs that are counted at once.
CHUNK_BYTES, WINDOW = 2 << 20, 2_000_000
#: Bits of the bitmap of frequent units: 16 MB.
BITS = 1 << 27

#: What each byte is: 0 part of a word, 1 between words, 2 between pieces.
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
HASHED = np.uint64(1 << 63)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Negative 64-bit hashes of pairs of numbers; ids, which are not negative, never equal one."""
    with np.errstate(over="ignore"):
        x = a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(32))) | HASHED).view(np.int64)


@dataclass
class Tokens:
    """The words of some texts: where they lie in the joined bytes, their piece, language and hash."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    piece: np.ndarray
    lang: np.ndarray
    langs: list[str]
    key: np.ndarray

    @classmethod
    def of(cls, texts: list[tuple[str, bytes]]) -> Tokens:
        langs = sorted({lang for lang, _ in texts})
        data = b"\n".join(text for _, text in texts) + b"\n"
        kind = KIND[np.frombuffer(data, np.uint8)]
        edges = np.diff(np.concatenate(([1], np.minimum(kind, 1))).astype(np.int8))
        starts, stops = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        ends = np.cumsum([len(text) + 1 for _, text in texts])
        lang = np.array([langs.index(lang) for lang, _ in texts])[np.searchsorted(ends, starts, "right")]
        with np.errstate(over="ignore"):
            codes = BYTE_CODES[np.frombuffer(data, np.uint8)] * np.cumprod(np.full(len(data), STEP))
            sums = np.concatenate(([np.uint64(0)], np.cumsum(codes)))
            word = (sums[stops] - sums[starts]) * np.cumprod(np.full(len(data), BACK))[starts]
        seeds = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in langs], np.uint64)
        key = mixed(word, seeds[lang]) if len(langs) else np.empty(0, np.int64)
        return cls(data, starts, stops, np.cumsum(kind == 2)[starts], lang, langs, key)

    def words(self, which: np.ndarray) -> pa.Array:
        """The words with these numbers, as strings."""
        edges = np.stack((self.starts, self.stops), axis=1).ravel().astype(np.int32)
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary(), len(edges) - 1, buffers).take(pa.array(2 * which)).cast(pa.string())


def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    """Words of the (language, text) rows, a few megabytes of text at a time; texts stay whole."""
    held: list[tuple[str, bytes]] = []
    size = 0
    for batch in batches:
        for lang, text in batch_rows(batch):
            held.append((lang, text.encode().lower()))
            size += len(held[-1][1])
            if size >= CHUNK_BYTES:
                yield Tokens.of(held)
                held, size = [], 0
    if held:
        yield Tokens.of(held)


@dataclass
class Level:
    """The frequent units of one length: hashes and ids of the top ones, and a bitmap of all."""

    keys: np.ndarray
    ids: np.ndarray
    bitmap: np.ndarray

    def known(self, key: np.ndarray) -> np.ndarray:
        """True for all frequent units, and for a few others that the bitmap cannot tell from them."""
        place = key & (BITS - 1)
        return (self.bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1

    def codes(self, key: np.ndarray) -> np.ndarray:
        """The ids of the top units, and the hashes of others."""
        if not len(self.keys):
            return key
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ids[at], key)


def extended(tokens: Tokens, levels: list[Level]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the last level's units and of the word after each, wherever the longer phrase may be frequent."""
    words, known = levels[0].codes(tokens.key), levels[0].known(tokens.key)
    unit = words
    for size, level in enumerate(levels[1:], 2):
        key = mixed(unit[:-1], words[size - 1 :])
        known = known[:-1] & known[1:] & (tokens.piece[: len(key)] == tokens.piece[size - 1 :]) & level.known(key)
        unit = level.codes(key)
    size = len(levels)
    fit = known[:-1] & known[1:] & (tokens.piece[: max(0, len(words) - size)] == tokens.piece[size:])
    return unit[:-1][fit], words[size:][fit]


def tile_counts(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """How often each pair of codes occurs: by direct address in full tiles, by sorting elsewhere."""
    tile = np.where((left >= 0) & (right >= 0), left // TILE * TILES + right // TILE, TILES * TILES)
    sizes = np.bincount(tile, minlength=TILES * TILES + 1)
    full = sizes >= FULL
    full[-1] = False
    order = np.argsort(tile.astype(np.uint16), kind="stable")
    stops = np.cumsum(sizes)
    for t in np.flatnonzero(full):
        own = order[stops[t] - sizes[t] : stops[t]]
        counts = np.bincount(left[own] % TILE * TILE + right[own] % TILE, minlength=TILE * TILE)
        cells = np.flatnonzero(counts)
        yield t // TILES * TILE + cells // TILE, t % TILES * TILE + cells % TILE, counts[cells]
    sparse = ~full[tile]
    left, right = left[sparse], right[sparse]
    _, first, counts = np.unique(mixed(left, right), return_index=True, return_counts=True)
    yield left[first], right[first], counts


def _word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``text``, ``key`` and ``n`` of every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in tokenised(batches):
            key, first, counts = np.unique(tokens.key, return_index=True, return_counts=True)
            langs = pa.array(tokens.langs, pa.string()).take(pa.array(tokens.lang[first]))
            columns = [langs, tokens.words(first), pa.array(key), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "text", "key", "n"])

    parts = texts.mapInArrow(run, "lang string, text string, key long, n long")
    return parts.groupBy("lang", "text", "key").agg(F.sum("n").alias("n"))


def _pair_counts(texts: DataFrame, levels: list[Level], least: int) -> DataFrame:
    """``left``, ``right`` and ``n`` of the units that one more word makes, if they occur ``least`` times."""
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            for columns in tile_counts(*(np.concatenate(side) for side in zip(*held, strict=True))):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["left", "right", "n"])

        held, size = [], 0
        for tokens in tokenised(batches):
            held.append(extended(tokens, shared.value))
            size += len(held[-1][0])
            if size >= WINDOW:
                yield from counted(held)
                held, size = [], 0
        if size:
            yield from counted(held)

    parts = texts.mapInArrow(run, "left long, right long, n long")
    counts = parts.groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)

    @pandas_udf("long")
    def key(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(mixed(left.to_numpy(), right.to_numpy()))

    return counts.withColumn("key", key("left", "right"))


def _ranked(units: DataFrame) -> tuple[Level, DataFrame]:
    """The level that tasks need for these units, and the units with their ``code``."""
    top = units.orderBy(F.desc("n"), "key").limit(RANKED).select("key").toPandas()["key"].to_numpy(np.int64)
    order = np.argsort(top)
    place = F.col("key").bitwiseAND(BITS - 1) + 1
    parts = units.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
    bitmap = np.zeros(BITS // 8, np.uint8)
    # At most 4096 rows of 4 KB, whatever the number of units.
    for bucket, bits in parts.collect():
        bitmap[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    ids = units.sparkSession.createDataFrame(pd.DataFrame({"key": top, "id": np.arange(len(top))}), "key long, id long")
    coded = units.join(F.broadcast(ids), "key", "left").withColumn("code", F.coalesce("id", "key")).drop("id", "key")
    return Level(top[order], order, bitmap), coded


def _scored(known: DataFrame) -> DataFrame:
    """Phrases of two words or more with the counts ``l`` and ``r`` and the ``score`` of their lowest-scoring cut."""
    words = F.split("text", " ")

    def part(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    cuts = F.transform(
        F.sequence(F.lit(1), F.col("size") - 1),
        lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.col("size") - k).alias("right")),
    )
    phrases = known.where("size > 1").select("lang", "text", "size", F.col("n").alias("a"), F.explode(cuts).alias("cut"))
    left = known.select("lang", F.col("text").alias("left"), F.col("n").alias("l"))
    right = known.select("lang", F.col("text").alias("right"), F.col("n").alias("r"))
    counted = phrases.select("lang", "text", "size", "a", "cut.*").join(left, ["lang", "left"]).join(right, ["lang", "right"])
    # Whole numbers of up to 38 digits, so nothing is rounded.
    a, l, r = (f"CAST({name} AS DECIMAL(19,0))" for name in "alr")
    score = F.expr(f"({a} * {a} * 1000000BD) div ({l} * {r})")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("lowest")
    return counted.groupBy("lang", "text", "size", "a").agg(lowest).select("lang", "text", "size", "a", "lowest.*")


def find_phrases(
    docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000,
    lang_col: str = "lang", text_col: str = "text",
) -> DataFrame:
    """The ``top`` phrases per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are lower-cased (A to Z), split into pieces at ``.,;:!?`` and line ends, and
    those into words at spaces and tabs. ``n`` counts all words of the language. A phrase
    has 2 to ``longest`` words and occurs ``a`` times within pieces, ``least`` or more.
    Cutting it into parts that occur l and r times gives the score floor(10**6 a a / (l r));
    the lowest cut counts, the shortest first part among equal ones. A phrase is dropped if
    a longer one that holds it occurs at least ``covered`` percent as often. Equal scores
    are ranked by ``a``, then by the phrase's bytes.

    Rows without a language count as ``und``, null texts as empty; repeated rows each
    count. Texts without frequent phrases give no rows. Words and pairs are told apart by
    63-bit hashes.
    """
    ship_package(docs.sparkSession)
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text")
    ).where("text IS NOT NULL")
    words = scratch.table(_word_counts(texts))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    level, coded = _ranked(words.where(F.col("n") >= least))
    coded = scratch.table(coded)
    levels, by_size = [level], [coded]
    for size in range(2, longest + 1):
        pairs = scratch.table(_pair_counts(texts, levels, least))
        level, units = _ranked(pairs)
        left = by_size[-1].select(F.col("code").alias("left"), "lang", F.col("text").alias("before"))
        right = coded.select(F.col("code").alias("right"), F.col("text").alias("after"))
        named = units.join(left, "left").join(right, "right")
        by_size.append(scratch.table(named.select("lang", F.concat_ws(" ", "before", "after").alias("text"), "n", "code")))
        levels.append(level)

    known = None
    for size, units in enumerate(by_size, 1):
        part = units.select("lang", "text", "n", F.lit(size).alias("size"))
        known = part if known is None else known.union(part)
    scored = scratch.table(_scored(known))

    parts = F.split("text", " ")
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1),
        lambda width: F.transform(
            F.sequence(F.lit(1), F.col("size") - width + 1), lambda start: F.array_join(F.slice(parts, start, width), " ")
        ),
    ))
    holders = scored.where("size > 2").select("lang", F.explode(inner).alias("text"), "a")
    most = holders.groupBy("lang", "text").agg(F.max("a").alias("held"))
    left_over = scored.join(most, ["lang", "text"], "left").where(
        F.col("held").isNull() | (100 * F.col("held") < covered * F.col("a"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text"))
    best = left_over.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return scratch.finish(best.join(totals, "lang").select(
        "lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score"
    ))
