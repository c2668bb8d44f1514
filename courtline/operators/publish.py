"""Published records and the per-season snapshot document.

Records are renamed, rounded to 6 places (NaN becomes null) and numbered in
publication order. The snapshot nests a season's records under its meta
block; a season's document is bounded by the size of a league (30 teams,
several hundred stints), not by the size of the feed, so collecting one
season's records into one row is safe at any scale. The canonical text is
written by a small per-row formatter over that one row per season.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from courtline.functions.columns import by_ordinal, published, season_ordinal

PLACES = 6


def _rounded(df: DataFrame, names) -> list[Column]:
    return [published(n, PLACES).alias(n) for n in names]


def publish_teams(teams: DataFrame) -> DataFrame:
    """Team records: provider ids, names, colours and rounded ratings, by provider id."""
    return teams.select(
        "season",
        season_ordinal([F.col("team_id")]).alias("ordinal"),
        F.col("team_id").alias("provider_id"),
        "name", "abbr", "primary_color", "secondary_color", "gp",
        *_rounded(teams, ("poss", "off_rtg", "def_rtg", "net_rtg", "pace")),
    )


def publish_players(stint_rows: DataFrame) -> DataFrame:
    """Player records, one per stint, by (provider id, team, stint id as text)."""
    order = [F.col("athlete_id"), F.col("team_id"), F.col("stint_id")]
    return stint_rows.select(
        "season",
        season_ordinal(order).alias("ordinal"),
        F.col("athlete_id").alias("provider_id"),
        F.col("team_id").alias("team_provider_id"),
        "name", "position", "jersey", "stint_id", "gp",
        published("mp", PLACES).alias("min_total"),
        *_rounded(stint_rows, ("min_per_game", "poss", "off_rtg", "def_rtg", "net_rtg", "ts_pct")),
    )


def publish_stints(stints: DataFrame, stint_poss: DataFrame) -> DataFrame:
    """Stint records with their possessions and ISO dates, by stint id as text."""
    joined = stints.join(stint_poss, ["season", "stint_id"], "left")
    return joined.select(
        "season",
        season_ordinal([F.col("stint_id")]).alias("ordinal"),
        F.col("athlete_id").alias("player_provider_id"),
        F.col("team_id").alias("team_provider_id"),
        "stint_id", "acquisition_type", "boundary_source",
        F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
        F.date_format("end_date", "yyyy-MM-dd").alias("end_date"),
        "gp",
        published(F.coalesce("poss", F.lit(0.0)), PLACES).alias("poss"),
    )


def _records(df: DataFrame, name: str) -> DataFrame:
    """One row per season with its records in ordinal order, fields name-sorted."""
    fields = sorted(c for c in df.columns if c not in ("season", "ordinal"))
    return df.groupBy("season").agg(
        by_ordinal(F.collect_list(F.struct("ordinal", F.struct(*fields).alias("r"))), "r").alias(name)
    )


def _empty(struct_of: DataFrame) -> Column:
    fields = sorted(c for c in struct_of.columns if c not in ("season", "ordinal"))
    dtype = struct_of.select(F.struct(*fields).alias("r")).schema["r"].dataType
    return F.array().cast(f"array<{dtype.simpleString()}>")


def snapshot_assemble(seasons: DataFrame, as_of_date: str, provider: str,
                      teams: DataFrame, players: DataFrame, stints: DataFrame,
                      verdict: DataFrame, flags: DataFrame, notes: DataFrame) -> DataFrame:
    """One snapshot document per season: meta plus the three record lists.

    ``flags`` are the detailed flags. Each becomes a variant with its own extras only.
    ``meta.notes`` are the season's intervention notes in order.
    """
    # Extras differ by check. JSON text leaves out those that a flag lacks.
    fields = [c for c in flags.columns if c not in ("season", "ordinal")]
    flag_rows = flags.select("season", "ordinal", F.to_json(F.struct(*fields)).alias("f")).groupBy("season").agg(
        by_ordinal(F.collect_list(F.struct("ordinal", "f")), "f").alias("flags"))
    note_rows = notes.groupBy("season").agg(by_ordinal(F.collect_list(F.struct(
        "ordinal", F.struct("count", "detail", "kind", "stage").alias("n"))), "n").alias("notes"))

    doc = (
        seasons.join(verdict.select("season", "confidence", "passed"), "season", "left")
        .join(flag_rows, "season", "left")
        .join(note_rows, "season", "left")
        .join(_records(teams, "teams"), "season", "left")
        .join(_records(players, "players"), "season", "left")
        .join(_records(stints, "stints"), "season", "left")
    )
    teams_list = F.coalesce("teams", _empty(teams))
    players_list = F.coalesce("players", _empty(players))
    stints_list = F.coalesce("stints", _empty(stints))
    meta = F.struct(
        F.lit(as_of_date).alias("as_of_date"),
        F.struct(
            F.size(players_list).cast("long").alias("players"),
            F.size(stints_list).cast("long").alias("stints"),
            F.size(teams_list).cast("long").alias("teams"),
        ).alias("counts"),
        F.coalesce("notes", F.array().cast(note_rows.schema["notes"].dataType)).alias("notes"),
        F.lit(provider).alias("provider"),
        F.struct(
            F.col("confidence"),
            F.transform(F.coalesce("flags", F.array().cast("array<string>")), F.parse_json).alias("flags"),
            F.col("passed"),
        ).alias("qa"),
        F.col("season"),
    )
    return doc.select(
        "season",
        F.lit(as_of_date).alias("as_of_date"),
        F.struct(meta.alias("meta"), players_list.alias("players"),
                 stints_list.alias("stints"), teams_list.alias("teams")).alias("document"),
    )


def snapshot_json(assembled: DataFrame) -> DataFrame:
    """Canonical JSON text of each season's snapshot.

    Spark writes the document with every null kept; the formatter then
    sorts keys at every level, indents by two spaces, keeps non-ASCII text
    as UTF-8 and ends with one newline. Equal inputs give equal bytes.
    """

    # Defined here, so that the code travels with the job and workers need no copy of this package.
    @pandas_udf(T.StringType())
    def canonical(texts: pd.Series) -> pd.Series:
        def one(text: str) -> str:
            return json.dumps(json.loads(text), sort_keys=True, indent=2, separators=(",", ": "), ensure_ascii=False) + "\n"

        return texts.map(one)

    compact = F.to_json("document", {"ignoreNullFields": "false"})
    return assembled.select("season", "as_of_date", canonical(compact).alias("document"))
