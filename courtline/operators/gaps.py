"""Deliveries that are missing or disagree: schedule entries, team lines and player lines of the same game.

Every input is first reduced to one row per season, game and team. The rows of all three are
then put on top of each other and aggregated once, so no large table is joined to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.columns import LINE_HASH, sorted_names, with_line_hash
from courtline.sources.scans import nan_free, typed

FINAL = "STATUS_FINAL"
ENTRY_FIELDS = (
    ("updated_at", T.TimestampType()), ("status", T.StringType()), ("home_team_id", T.LongType()),
    ("away_team_id", T.LongType()), ("home_score", T.LongType()), ("away_score", T.LongType()),
    ("season_type", T.LongType()),
)


def schedule_entries(spark: SparkSession, raw: DataFrame | None) -> DataFrame:
    """The latest schedule row of each season's game; among equally late ones the greatest. No schedule gives no rows."""
    if raw is None:
        fields = ", ".join(f"{name} {dtype.simpleString()}" for name, dtype in ENTRY_FIELDS)
        return spark.createDataFrame([], f"season long, game_id long, {fields}")
    latest = F.max(F.struct(*(typed(raw, name, dtype) for name, dtype in ENTRY_FIELDS)))
    key = typed(raw, "id" if "id" in raw.columns else "game_id", T.LongType())
    return raw.groupBy(typed(raw, "season", T.LongType()), key.alias("game_id")).agg(latest.alias("entry")).select(
        "season", "game_id", "entry.*")


def feed_gaps(entries: DataFrame, raw_team: DataFrame, raw_player: DataFrame) -> DataFrame:
    """Each team's game that lacks a schedule entry, a final status, a team line or player lines, or whose scores differ.

    ``entries`` are ``schedule_entries``; both box tables are raw, and all season types count.
    Expected are all games with a box line and all that the schedule calls final. A missing
    score differs from nothing. ``problems`` is in alphabetical order.
    """
    c = F.col
    home = F.struct(c("home_team_id").alias("team_id"), c("home_score").alias("schedule_score"))
    away = F.struct(c("away_team_id").alias("team_id"), c("away_score").alias("schedule_score"))
    both = F.when(c("home_team_id") == c("away_team_id"), F.array(home)).otherwise(F.array(home, away))
    named = entries.select("season", "game_id", (F.coalesce("status", F.lit("")) == FINAL).alias("final"), F.inline(both)).where(
        "team_id IS NOT NULL").withColumns({"scheduled": F.lit(True), "expected": c("final")})

    key = ["season", "game_id", "team_id"]
    team_lines = raw_team.select(
        *key, typed(raw_team, "team_score", T.LongType()), F.lit(True).alias("team_line"), F.lit(True).alias("expected"))

    players = with_line_hash(nan_free(raw_player))
    player_lines = (
        players.select(*key, *LINE_HASH, typed(players, "points", T.DoubleType()), c("minutes").isNotNull().alias("player_line"))
        .dropDuplicates([*key, *LINE_HASH])
        .select(*key, F.when(c("player_line"), c("points")).alias("points"), "player_line", F.lit(True).alias("expected"))
    )

    def any_of(name: str):
        return F.coalesce(F.bool_or(name), F.lit(False)).alias(name)

    games = (
        named.unionByName(team_lines, allowMissingColumns=True).unionByName(player_lines, allowMissingColumns=True)
        .groupBy(*key).agg(
            F.max("schedule_score").alias("schedule_score"), F.max("team_score").alias("team_score"),
            F.sum("points").alias("player_points"),
            *(any_of(name) for name in ("expected", "scheduled", "final", "team_line", "player_line")))
        .where("expected")
    )
    problems = sorted_names([
        ("no_schedule", ~c("scheduled")),
        ("not_final", c("scheduled") & ~c("final")),
        ("no_team_line", ~c("team_line")),
        ("no_player_lines", ~c("player_line")),
        ("score_differs", c("schedule_score") != c("team_score")),
        ("points_differ", c("player_points") != c("team_score")),
    ])
    return games.select(*key, "schedule_score", "team_score", "player_points", problems.alias("problems")).where(
        F.size("problems") > 0)
