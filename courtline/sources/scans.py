"""Scans of the raw box-score feed into the declared schemas.

Each scan keeps every raw row of the requested seasons. The season filter is
applied to the raw relation, so it reaches the Parquet reader as a pushed
filter, and only declared columns are selected, so nothing else is read.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.schemas import (
    PLAYER_BOX_FIELDS,
    PLAYER_CORE_FIELDS,
    SCHEDULE_FIELDS,
    TEAM_BOX_FIELDS,
    struct_of,
)

TABLE_NAMES = ("player_box", "team_box", "schedules", "player_core", "landing_files")


def table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Where the table lies: ``<root>/<name>.parquet`` (a file or a folder of parts) or ``<root>/<name>``."""
    for path in (f"{root}/{name}.parquet", f"{root}/{name}"):
        try:
            spark.read.parquet(path)
            return path
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    return None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Read a table of the folder; None if absent."""
    path = table_path(spark, root, name)
    return None if path is None else spark.read.parquet(path)


@dataclass(frozen=True)
class RawTables:
    """The raw tables of one feed folder. Dimensions may be absent (None)."""

    player_box: DataFrame
    team_box: DataFrame
    schedules: DataFrame | None
    player_core: DataFrame | None
    landing_files: DataFrame | None

    @classmethod
    def load(cls, spark: SparkSession, root: str, prefix: str = "") -> RawTables:
        """The tables of the folder whose names start with ``prefix``."""
        tables = {name: read_table(spark, root, prefix + name) for name in TABLE_NAMES}
        for name in ("player_box", "team_box"):
            if tables[name] is None:
                raise FileNotFoundError(f"{root}: no {prefix}{name} table")
        return cls(**tables)


def season_filter(raw: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    """Rows of the requested seasons; all rows when ``seasons`` is None."""
    if seasons is None:
        return raw
    return raw.where(F.col("season").isin([int(s) for s in seasons]))


def typed(raw: DataFrame, name: str, dtype: T.DataType) -> Column:
    """``name`` read as ``dtype``: NaN becomes null, absent becomes null,
    a value that cannot be converted becomes null."""
    present = {f.name: f.dataType for f in raw.schema.fields}
    if name not in present:
        return F.lit(None).cast(dtype).alias(name)
    c = F.col(name)
    if isinstance(present[name], (T.DoubleType, T.FloatType)):
        c = F.nanvl(c, F.lit(None))
    if present[name] == dtype:
        return c.alias(name)
    return c.try_cast(dtype).alias(name)


def nan_free(raw: DataFrame) -> DataFrame:
    """Every raw column, with NaN in floating columns turned into null."""
    return raw.select(
        *[
            F.nanvl(F.col(f.name), F.lit(None)).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else F.col(f.name)
            for f in raw.schema.fields
        ]
    )


def declared(raw: DataFrame, fields) -> list[Column]:
    """The declared columns of ``fields`` over ``raw``, in declared order."""
    return [typed(raw, f[0], f[1]) for f in fields]


def player_box_scan(raw: DataFrame, seasons: Iterable[int] | None = None) -> DataFrame:
    """Raw player box lines in the declared schema, nothing dropped."""
    raw = season_filter(raw, seasons)
    return raw.select(*declared(raw, PLAYER_BOX_FIELDS))


def team_box_scan(raw: DataFrame, seasons: Iterable[int] | None = None) -> DataFrame:
    """Raw team box lines in the declared schema, nothing dropped."""
    raw = season_filter(raw, seasons)
    return raw.select(*declared(raw, TEAM_BOX_FIELDS))


def schedule_key(raw: DataFrame | None) -> str | None:
    """The schedule's game key column: ``id``, else ``game_id``; None if unusable.

    A schedule can mark games only if it has a game key and ``type_id``.
    """
    if raw is None or "type_id" not in raw.columns:
        return None
    for key in ("id", "game_id"):
        if key in raw.columns:
            return key
    return None


def schedule_scan(
    spark: SparkSession, raw: DataFrame | None, seasons: Iterable[int] | None = None
) -> DataFrame:
    """Schedule rows with a stable game key; empty when the table is unusable.

    ``game_id`` is the schedule's ``id``, or its ``game_id`` when there is no
    ``id``. Repeated and superseded rows are all kept.
    """
    key = schedule_key(raw)
    if key is None:
        return spark.createDataFrame([], struct_of(SCHEDULE_FIELDS))
    raw = season_filter(raw, seasons)
    return raw.select(
        typed(raw, "season", T.LongType()),
        typed(raw, key, T.LongType()).alias("game_id"),
        typed(raw, "type_id", T.LongType()),
        typed(raw, "notes_headline", T.StringType()),
    )


def player_core_scan(
    spark: SparkSession, raw: DataFrame | None, seasons: Iterable[int] | None = None
) -> DataFrame:
    """Athlete dimension rows with their draft year; empty when absent."""
    if raw is None:
        return spark.createDataFrame([], struct_of(PLAYER_CORE_FIELDS))
    raw = season_filter(raw, seasons)
    return raw.select(*declared(raw, PLAYER_CORE_FIELDS))


def requested_seasons(
    spark: SparkSession,
    player_box: DataFrame,
    team_box: DataFrame,
    seasons: Iterable[int] | None = None,
) -> DataFrame:
    """One row per requested season: the given list, else every season present
    in the raw player or team box. Only the ``season`` column is scanned."""
    if seasons is not None:
        return spark.createDataFrame(
            [(int(s),) for s in sorted(set(seasons))], "season long"
        )
    return (
        player_box.select(F.col("season").cast("long").alias("season"))
        .unionByName(team_box.select(F.col("season").cast("long").alias("season")))
        .distinct()
    )


def list_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List every file under a landing folder as (path, modification_time, length).

    Uses the binary-file source with only metadata columns selected, so file
    contents are never read.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            "path",
            F.col("modificationTime").alias("modification_time"),
            "length",
        )
    )
