"""Loads landing files of many seasons, one per season and kind, whose columns and types may differ.

All files are audited before any is read, and exactly those of complete seasons are read.
Files with equal columns are scanned together and brought into the declared schema, so the
plan has one branch per layout that occurs, not one per file.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.schemas import (
    INPUT_KINDS,
    MIN_INPUT_BYTES,
    PLAYER_BOX_FIELDS,
    PLAYER_CORE_FIELDS,
    SCHEDULE_FIELDS,
    TEAM_BOX_FIELDS,
    struct_of,
)
from courtline.sources.audit import listed_seasons, source_audit
from courtline.sources.scans import (
    RawTables,
    list_landing_folder,
    player_box_scan,
    player_core_scan,
    schedule_scan,
    team_box_scan,
)

FIELDS = dict(zip(INPUT_KINDS, (PLAYER_BOX_FIELDS, TEAM_BOX_FIELDS, SCHEDULE_FIELDS, PLAYER_CORE_FIELDS), strict=True))


@dataclass(frozen=True)
class LoadedSeasons:
    """One table per kind in its declared schema, and what became of each season's files.

    ``report`` has ``season``, ``kind``, the audit's ``status``, ``loaded``, ``rows``,
    ``athletes`` (distinct ids, null for kinds without athletes) and ``absent_columns``,
    the declared columns that a loaded file lacks.
    """

    tables: dict[str, DataFrame]
    report: DataFrame

    def raw_tables(self) -> RawTables:
        """The tables as input of a feed."""
        return RawTables(*(self.tables[kind] for kind in INPUT_KINDS), landing_files=None)


def _scanned(spark: SparkSession, kind: str, raw: DataFrame) -> DataFrame:
    scans = {
        "player_box": lambda: player_box_scan(raw), "team_box": lambda: team_box_scan(raw),
        "schedule": lambda: schedule_scan(spark, raw), "player_core": lambda: player_core_scan(spark, raw),
    }
    return scans[kind]()


def _absent(kind: str, columns: Iterable[str]) -> list[str]:
    """Declared columns that a file lacks; a schedule's ``id`` serves as its ``game_id``."""
    present = set(columns) | ({"game_id"} if kind == "schedule" and "id" in columns else set())
    return sorted({field[0] for field in FIELDS[kind]} - present)


def load_season_files(
    spark: SparkSession, folder: str, seasons: Iterable[int] | None = None, min_bytes: int = MIN_INPUT_BYTES
) -> LoadedSeasons:
    """Load '<kind>_<season>.parquet' files from anywhere below ``folder``, of these seasons or of all found there.

    A season is loaded only if its files of all kinds are there and have at least
    ``min_bytes``. Of several files with one name, the largest counts.
    """
    listing = list_landing_folder(spark, folder)
    wanted = listed_seasons(listing) if seasons is None else spark.createDataFrame([(int(s),) for s in seasons], "season long").distinct()
    name = F.element_at(F.split("path", "/"), -1)
    paths = listing.groupBy(name.alias("file_name")).agg(F.max_by("path", F.struct("length", "path")).alias("path"))
    audited = source_audit(spark, listing, wanted, min_bytes).withColumn(
        "file_name", F.concat_ws("", "kind", F.lit("_"), F.col("season").cast("string"), F.lit(".parquet")))
    # One row per season and kind.
    files = audited.join(paths, "file_name", "left").select("season", "kind", "status", "path").collect()
    incomplete = {file.season for file in files if file.status != "ok"}
    loaded = [file for file in files if file.season not in incomplete]

    layouts: dict[tuple, list[str]] = {}
    absent: dict[tuple[int, str], list[str]] = {}
    for file in loaded:
        # Reads the footer alone.
        schema = spark.read.parquet(file.path).schema
        layouts.setdefault((file.kind, schema.json()), []).append(file.path)
        absent[file.season, file.kind] = _absent(file.kind, schema.names)
    parts: dict[str, list[DataFrame]] = {kind: [] for kind in INPUT_KINDS}
    for (kind, _), same in sorted(layouts.items()):
        parts[kind].append(_scanned(spark, kind, spark.read.parquet(*same)))
    tables = {
        kind: reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], struct_of(FIELDS[kind]))
        for kind, frames in parts.items()
    }

    known = spark.createDataFrame(
        [(f.season, f.kind, f.status, f.season not in incomplete, absent.get((f.season, f.kind), [])) for f in files],
        "season long, kind string, status string, loaded boolean, absent_columns array<string>")
    counts = reduce(DataFrame.unionByName, (
        table.groupBy("season").agg(
            F.count("*").alias("rows"),
            (F.count_distinct("athlete_id") if "athlete_id" in table.columns else F.lit(None)).cast("long").alias("athletes"),
        ).withColumn("kind", F.lit(kind))
        for kind, table in tables.items()
    ))
    with_athletes = [kind for kind, fields in FIELDS.items() if "athlete_id" in {field[0] for field in fields}]
    report = known.join(counts, ["season", "kind"], "left").select(
        "season", "kind", "status", "loaded", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.when(F.col("kind").isin(with_athletes), F.coalesce("athletes", F.lit(0))).cast("long").alias("athletes"),
        "absent_columns",
    )
    return LoadedSeasons(tables, report)
