"""Intervention notes: the ordered count of every drop, repair and stage output.

Each note is one row (season, stage, kind, count, detail). The parts are
small per-season aggregates of frames the run already holds, so the notes
add aggregations, not scans of the raw feed. Zero counts are omitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import season_ordinal

# Player drop reasons and the note kinds that count them, in note order.
DROP_NOTES = (
    ("repeated", "dropped_repeated_rows"),
    ("non_regular_season", "dropped_non_regular_season"),
    ("non_counting_game", "dropped_non_counting_games"),
    ("exhibition_team", "dropped_exhibition_teams"),
    ("null_athlete_id", "dropped_null_athlete_id"),
)

NOTE_COLUMNS = "season long, position long, stage string, kind string, count long, detail string"


def _note(df: DataFrame, position: int, stage: str, kind: Column | str, count: Column,
          detail: Column | None = None) -> DataFrame:
    return df.select(
        F.col("season").cast("long").alias("season"),
        F.lit(position).cast("long").alias("position"),
        F.lit(stage).alias("stage"),
        (F.lit(kind) if isinstance(kind, str) else kind).alias("kind"),
        count.cast("long").alias("count"),
        (detail if detail is not None else F.lit(None).cast("string")).alias("detail"),
    )


def _per_season(seasons: DataFrame, df: DataFrame, name: str, agg: Column) -> DataFrame:
    counts = df.groupBy("season").agg(agg.alias(name))
    return seasons.join(counts, "season", "left").withColumn(
        name, F.coalesce(F.col(name), F.lit(0)).cast("long"))


def intervention_notes(
    seasons: DataFrame,
    player_drops: DataFrame,
    excluded_games: DataFrame,
    schedule_usable: bool,
    repairs: DataFrame,
    player_lines: DataFrame,
    clean_team: DataFrame,
    stints: DataFrame,
    rookies: DataFrame,
    teams: DataFrame,
    stint_rows: DataFrame,
) -> DataFrame:
    """Notes of every requested season, numbered in stage order from 1.

    ``player_drops`` are the player rows of the drop counts; the four
    ``dropped_`` notes and ``dropped_repeated_rows`` count player rows only.
    ``player_lines`` holds numbers of clean player rows as ``lines``.
    """
    parts = []
    drops = seasons.join(player_drops, "season", "left")
    for i, (reason, kind) in enumerate(DROP_NOTES):
        rows = drops.where(F.col("reason") == reason)
        detail = None
        if reason == "non_counting_game":
            games = _per_season(seasons, excluded_games, "games", F.count(F.lit(1)))
            rows = rows.join(games, "season", "left")
            detail = F.format_string("%d non-counting games", F.coalesce("games", F.lit(0)))
        parts.append(_note(rows, 10 + 2 * i, "normalize", kind, F.col("rows"), detail))
    if not schedule_usable:
        parts.append(_note(seasons, 15, "normalize", "schedule_metadata_unavailable", F.lit(1)))
    n_repairs = _per_season(seasons, repairs, "n", F.count(F.lit(1)))
    parts.append(_note(n_repairs, 20, "normalize", "repaired_underreported_total_turnovers", F.col("n")))

    validated = _per_season(seasons, player_lines, "p", F.sum("lines")).join(
        _per_season(seasons, clean_team, "t", F.count(F.lit(1))), "season")
    parts.append(_note(validated, 30, "validate", "rows_validated", F.col("p") + F.col("t")))

    per_athlete = stints.groupBy("season", "athlete_id").agg(F.count(F.lit(1)).alias("n"))
    resolved = _per_season(seasons, per_athlete, "stints", F.sum("n")).join(
        _per_season(seasons, per_athlete, "movers", F.count_if(F.col("n") > 1)), "season")
    parts.append(_note(resolved, 40, "transactions", "stints_resolved", F.col("stints"),
                       F.format_string("%d athletes with more than one stint", "movers")))

    labels = stints.groupBy("season", "acquisition_type").agg(F.count(F.lit(1)).alias("n"))
    labelled = labels.join(seasons, "season", "left_semi")
    parts.append(_note(labelled, 50, "transactions",
                       F.concat(F.lit("acquisition_"), F.col("acquisition_type")), F.col("n"))
                 .withColumn("__by", F.col("count")))

    n_rookies = _per_season(seasons, rookies, "n", F.count(F.lit(1)))
    parts.append(_note(n_rookies.where(F.col("n") == 0), 60, "transactions",
                       "draft_data_unavailable", F.lit(1)))
    changes = _per_season(seasons, stints.where(F.col("acquisition_type") == "team_change"),
                          "n", F.count(F.lit(1)))
    parts.append(_note(changes, 70, "transactions", "acquisition_mechanism_unavailable", F.col("n")))

    parts.append(_note(_per_season(seasons, teams, "n", F.count(F.lit(1))), 80, "aggregate",
                       "teams_rated", F.col("n")))
    parts.append(_note(_per_season(seasons, stint_rows, "n", F.count(F.lit(1))), 90, "aggregate",
                       "player_stints_rated", F.col("n")))

    notes = None
    for part in parts:
        if "__by" not in part.columns:
            part = part.withColumn("__by", F.lit(0).cast("long"))
        notes = part if notes is None else notes.unionByName(part)
    notes = notes.where(F.col("count") > 0)
    ordinal = season_ordinal([F.col("position"), F.desc("__by"), F.col("kind")])
    return notes.withColumn("ordinal", ordinal).select(
        "season", "ordinal", "stage", "kind", "count", "detail")
