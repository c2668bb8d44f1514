"""Row rules on the clean box scores and the per-season validation report.

Every rule is a named boolean column; one pass evaluates them all into a
sorted array of broken rule names, so validating costs a projection over
the clean rows, not a job per rule. A missing stat passes every rule on it,
and a pair rule is skipped when either side is missing.

``schema_check`` inspects the raw tables: declared columns that are absent,
or present with values that cannot be read as the declared type, found in
one aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.columns import any_broken, sorted_names
from courtline.schemas import (
    PLAYER_BOX_FIELDS,
    PLAYER_STAT_COLUMNS,
    TEAM_BOX_FIELDS,
    TEAM_STAT_COLUMNS,
)

MAX_MINUTES = 73.0
# How many failures a report shows, and how many rule names per failure.
FIRST_FAILURES = 5
NAMES_PER_FAILURE = 5

HOME_AWAY = ("home", "away")

PLAYER_REQUIRED = (
    "season", "game_id", "game_date", "team_id", "opponent_team_id", "athlete_id",
    "athlete_display_name", "team_score", "opponent_team_score", "home_away", "did_not_play",
)
TEAM_REQUIRED = (
    "season", "game_id", "game_date", "team_id", "opponent_team_id", "team_display_name",
    "team_abbreviation", "team_score", "opponent_team_score", "team_home_away",
) + TEAM_STAT_COLUMNS + ("turnovers", "team_turnovers", "total_turnovers")

_MADE_ATTEMPTED = (
    ("fg_made_gt_attempted", "field_goals_made", "field_goals_attempted"),
    ("three_made_gt_attempted", "three_point_field_goals_made", "three_point_field_goals_attempted"),
    ("ft_made_gt_attempted", "free_throws_made", "free_throws_attempted"),
)


def _rule(name: str, broken: Column) -> tuple[str, Column]:
    return name, broken


def player_rules() -> list[tuple[str, Column]]:
    """The row rules of a clean player row, as (name, broken) pairs."""
    c = F.col
    rules = [_rule(f"null_{n}", c(n).isNull()) for n in PLAYER_REQUIRED]
    rules += [_rule(f"negative_{n}", c(n) < 0)
              for n in ("team_score", "opponent_team_score") + PLAYER_STAT_COLUMNS]
    rules.append(_rule("minutes_out_of_range", ~c("minutes").between(0.0, MAX_MINUTES)))
    rules.append(_rule("home_away_invalid", ~F.coalesce(c("home_away").isin(*HOME_AWAY), F.lit(False))))
    rules += [_rule(name, c(made) > c(att)) for name, made, att in _MADE_ATTEMPTED]
    rules.append(_rule("three_made_gt_fg_made",
                       c("three_point_field_goals_made") > c("field_goals_made")))
    return rules


def team_rules() -> list[tuple[str, Column]]:
    """The row rules of a clean team row, as (name, broken) pairs."""
    c = F.col
    rules = [_rule(f"null_{n}", c(n).isNull()) for n in TEAM_REQUIRED]
    rules += [_rule(f"negative_{n}", c(n) < 0)
              for n in ("team_score", "opponent_team_score") + TEAM_STAT_COLUMNS
              + ("turnovers", "total_turnovers")]
    rules.append(_rule("team_home_away_invalid", ~F.coalesce(c("team_home_away").isin(*HOME_AWAY), F.lit(False))))
    rules += [_rule(name, c(made) > c(att)) for name, made, att in _MADE_ATTEMPTED]
    rules.append(_rule("turnover_identity",
                       F.abs(c("total_turnovers") - (c("turnovers") + c("team_turnovers"))) > 0.5))
    return rules


def player_row_violations(clean_player: DataFrame) -> DataFrame:
    """Clean player rows breaking at least one rule, with every rule broken."""
    rules = player_rules()
    return (
        clean_player.where(any_broken(rules))
        .withColumn("violations", sorted_names(rules))
        .select("season", "game_id", "game_date", "team_id", "athlete_id",
                "athlete_display_name", "violations")
    )


def team_row_violations(clean_team: DataFrame) -> DataFrame:
    """Clean team rows breaking at least one rule, with every rule broken."""
    rules = team_rules()
    return (
        clean_team.where(any_broken(rules))
        .withColumn("violations", sorted_names(rules))
        .select("season", "game_id", "game_date", "team_id", "violations")
    )


def _failures(player_bad: DataFrame, team_bad: DataFrame) -> DataFrame:
    return player_bad.select(
        "season", F.lit(0).alias("table_order"), F.lit("player_box").alias("table_name"),
        "game_id", "game_date", "team_id", "athlete_id", "athlete_display_name", "violations",
    ).unionByName(team_bad.select(
        "season", F.lit(1).alias("table_order"), F.lit("team_box").alias("table_name"),
        "game_id", "game_date", "team_id",
        F.lit(None).cast("long").alias("athlete_id"),
        F.lit(None).cast("string").alias("athlete_display_name"), "violations",
    ))


def validation_first_failures(player_bad: DataFrame, team_bad: DataFrame) -> DataFrame:
    """The first five failing rows of each failing season, in report order.

    Player rows come before team rows, each by (game_date, game_id, team_id,
    athlete_id) with nulls last. The row-number filter is planned as a
    group limit, so each task forwards at most five rows per season to the
    final ranking, whatever the number of bad rows.
    """
    order = [F.col("table_order"), F.col("game_date").asc_nulls_last(),
             F.col("game_id").asc_nulls_last(), F.col("team_id").asc_nulls_last(),
             F.col("athlete_id").asc_nulls_last(),
             F.col("athlete_display_name").asc_nulls_last(), F.col("violations")]
    rank = F.row_number().over(Window.partitionBy("season").orderBy(*order))
    return (
        _failures(player_bad, team_bad)
        .withColumn("rank", rank.cast("long"))
        .where(F.col("rank") <= FIRST_FAILURES)
        .select("season", "rank", "table_name", "game_id", "game_date", "team_id",
                "athlete_id", "athlete_display_name",
                F.slice("violations", 1, NAMES_PER_FAILURE).alias("violations"))
    )


def validation_report(seasons: DataFrame, player_lines: DataFrame, clean_team: DataFrame,
                      player_bad: DataFrame, team_bad: DataFrame) -> DataFrame:
    """Per season: passed, rows validated, bad row counts and the first failures.

    ``player_lines`` holds numbers of clean player rows as ``lines``.
    """
    def count_by_season(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("season").agg(F.count(F.lit(1)).alias(name))

    first = validation_first_failures(player_bad, team_bad).groupBy("season").agg(
        F.array_sort(F.collect_list(F.struct(
            "rank", "table_name", "game_id", "game_date", "team_id", "athlete_id",
            "athlete_display_name", "violations"))).alias("ranked")
    )
    entry = F.transform("ranked", lambda r: F.struct(
        r["table_name"].alias("table_name"), r["game_id"].alias("game_id"),
        r["game_date"].alias("game_date"), r["team_id"].alias("team_id"),
        r["athlete_id"].alias("athlete_id"),
        r["athlete_display_name"].alias("athlete_display_name"),
        r["violations"].alias("violations"),
    ))
    player_rows = player_lines.groupBy("season").agg(F.sum("lines").alias("player_rows"))
    out = seasons.join(player_rows, "season", "left")
    for df, name in ((clean_team, "team_rows"), (player_bad, "bad_player_rows"), (team_bad, "bad_team_rows")):
        out = out.join(count_by_season(df, name), "season", "left")
    out = out.join(first, "season", "left")

    def z(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    empty = F.array().cast(
        "array<struct<table_name:string,game_id:bigint,game_date:date,team_id:bigint,"
        "athlete_id:bigint,athlete_display_name:string,violations:array<string>>>")
    return out.select(
        "season",
        ((z("bad_player_rows") == 0) & (z("bad_team_rows") == 0)).alias("passed"),
        (z("player_rows") + z("team_rows")).alias("rows_validated"),
        z("bad_player_rows").alias("bad_player_rows"),
        z("bad_team_rows").alias("bad_team_rows"),
        F.coalesce(entry, empty).alias("first_failures"),
    )


# Required raw columns and their declared types, per table.
SCHEMA_REQUIRED = {
    "player_box": tuple((f[0], f[1]) for f in PLAYER_BOX_FIELDS if f[2] and f[0] != "season_type"),
    "team_box": tuple(
        (f[0], f[1]) for f in TEAM_BOX_FIELDS
        if f[2] and f[0] not in ("season_type", "team_color", "team_alternate_color")
    ),
}


def _unconvertible(name: str, have: T.DataType, want: T.DataType) -> Column:
    """True on a value of ``name`` that cannot be read as ``want``."""
    c = F.col(name)
    if isinstance(have, (T.DoubleType, T.FloatType)):
        c = F.nanvl(c, F.lit(None))
    if isinstance(want, T.LongType) and isinstance(have, (T.DoubleType, T.FloatType, T.DecimalType)):
        return c.isNotNull() & ((c != F.floor(c)) | c.try_cast(want).isNull())
    return c.isNotNull() & c.try_cast(want).isNull()


def schema_check(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Required columns that are absent or not readable as their declared type.

    A column whose raw type already is the declared type needs no scan;
    the others are checked together in one aggregation per table.
    """
    rows: list[tuple[str, str, str]] = []
    for table_name, required in SCHEMA_REQUIRED.items():
        raw = tables[table_name]
        present = {f.name: f.dataType for f in raw.schema.fields}
        checks = {}
        for name, want in required:
            if name not in present:
                rows.append((table_name, name, "absent"))
            elif present[name] != want:
                checks[name] = _unconvertible(name, present[name], want)
        if checks:
            bad = raw.agg(*[F.count_if(expr).alias(n) for n, expr in checks.items()]).first()
            rows += [(table_name, n, "wrong_type") for n in checks if bad[n] > 0]
    return spark.createDataFrame(rows, "table_name string, column_name string, problem string")
