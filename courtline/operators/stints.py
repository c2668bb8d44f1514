"""Player stints: unbroken runs of an athlete's played games for one team.

A stint starts on an athlete's first played game of a season and again
whenever the team differs from the previous played game's; teams A, B, A
give three stints. Unplayed games and time gaps never split one.

Plan shape. The window is partitioned by (season, athlete_id), the
partitioning the clean player box already has, so sequencing is a sort
within partitions with no exchange. A partition holds one athlete's season,
which the length of a season bounds (about a hundred rows), so no key can
grow with the data. Stint spans and the stint-keyed totals group on keys
that contain (season, athlete_id) and reuse the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import LINE_HASH, id_text
from courtline.operators.ratings import game_line_totals

GAME_ORDER = ("game_date", "game_id", "team_id")

# Acquisition labels and the evidence behind each, in the order they are tried.
TEAM_CHANGE = ("team_change", "game_log_inference")
ROOKIE_DEBUT = ("rookie_debut", "draft_data")
SEASON_START = ("season_start", "season_start")


def _sequenced(rows: DataFrame, order: tuple[str, ...] = GAME_ORDER, **more: Column) -> DataFrame:
    """Rows with their stint sequence and id; unplayed rows neither start nor split a stint.

    ``order`` starts with the game order. ``more`` are columns to add in the same pass.
    """
    w = Window.partitionBy("season", "athlete_id").orderBy(*order)
    played_team = F.when(F.col("played"), F.col("team_id"))
    previous = F.last(played_team, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("played") & ~F.coalesce(previous == F.col("team_id"), F.lit(False))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumns({"is_new_stint": starts, **more})
        .withColumn("stint_sequence", F.sum(F.col("is_new_stint").cast("long")).over(running))
        .withColumn("stint_id", id_text("athlete_id", "team_id", "stint_sequence"))
    )


def stint_boundaries(clean_player: DataFrame) -> DataFrame:
    """Each played game of each athlete with its stint sequence and stint id.

    ``stint_id`` is '<athlete>-<team>-<sequence>', unique within a season.
    Played rows of the clean player box keep all their columns.
    """
    return _sequenced(clean_player.where("played"))


def stint_boundary_rows(sequenced: DataFrame) -> DataFrame:
    """The published columns of ``stint_boundaries``."""
    return sequenced.select(
        "season", "athlete_id", "game_id", "game_date", "team_id",
        "is_new_stint", "stint_sequence", "stint_id",
    )


def line_totals(clean_player: DataFrame) -> DataFrame:
    """Every clean player row, added up in one pass: each stint's bounds, totals and number of ``lines``.

    An athlete's unplayed rows for a team are one more row without a stint, so
    that counts and team minutes need no second pass over the rows.
    """
    return _stint_lines(_sequenced(clean_player))


def _stint_lines(sequenced: DataFrame, *keys: str) -> DataFrame:
    sequence = F.when(F.col("played"), F.col("stint_sequence"))
    totals = game_line_totals(
        sequenced.withColumn("stint_sequence", sequence),
        ["season", "athlete_id", "team_id", "stint_sequence", *keys],
        F.min("game_date").alias("start_date"), F.max("game_date").alias("end_date"),
        F.count(F.lit(1)).alias("lines"))
    return totals.withColumn("stint_id", F.when(
        F.col("stint_sequence").isNotNull(), id_text("athlete_id", "team_id", "stint_sequence")))


def line_tally(marked: DataFrame) -> DataFrame:
    """``marked_player_lines`` added up in one pass: ``line_totals``, and beside them dropped lines by ``reason``.

    Equal lines of an athlete follow each other, so a repeat is told by the line before
    it. A repeat has its line's team, so it starts no stint.
    """
    order = (*GAME_ORDER, *LINE_HASH)
    w = Window.partitionBy("season", "athlete_id").orderBy(*order)
    first, second = (F.lag(half).over(w) == F.col(half) for half in LINE_HASH)
    kept = marked.withColumn("played", F.col("played") & F.col("reason").isNull())
    rows = _sequenced(kept, order, repeated=F.coalesce(first & second, F.lit(False)))
    reason = F.when(F.col("repeated"), F.lit("repeated")).otherwise(F.col("reason"))
    return _stint_lines(rows.withColumn("reason", reason), "reason")


def clean_line_totals(tally: DataFrame) -> DataFrame:
    """The ``line_totals`` among a ``line_tally``."""
    return tally.where(F.col("reason").isNull()).drop("reason")


def stint_totals(lines: DataFrame) -> DataFrame:
    """The stints among ``line_totals``, with their bounds and the totals of their games."""
    return lines.where(F.col("stint_id").isNotNull()).drop("lines")


def player_stints(totals: DataFrame, rookies: DataFrame) -> DataFrame:
    """One row per (season, stint_id) of ``stint_totals`` with its bounds, games and label.

    First match wins: a sequence above 1 is a team change inferred from the
    game log; an athlete drafted the year before is a rookie debut; anything
    else started with the season.
    """
    rookie_flags = rookies.select("season", "athlete_id", F.lit(True).alias("is_rookie"))
    labelled = totals.join(rookie_flags, ["season", "athlete_id"], "left")

    def label(i: int):
        return (
            F.when(F.col("stint_sequence") > 1, F.lit(TEAM_CHANGE[i]))
            .when(F.col("is_rookie"), F.lit(ROOKIE_DEBUT[i]))
            .otherwise(F.lit(SEASON_START[i]))
        )

    return labelled.select(
        "season", "stint_id", "athlete_id", "team_id", "stint_sequence",
        "start_date", "end_date", "gp",
        label(0).alias("acquisition_type"), label(1).alias("boundary_source"),
    )


def player_games_with_stint(clean_player: DataFrame) -> DataFrame:
    """Every clean player row with its stint id; unplayed rows carry none.

    One window over all rows, in which unplayed ones are masked, so the table
    is neither read twice nor joined to itself.
    """
    return _sequenced(clean_player).select(
        "season", "game_id", "athlete_id", "team_id", "played",
        F.when(F.col("played"), F.col("stint_id")).alias("stint_id"),
    )


def multi_stint_players(lines: DataFrame, stints: DataFrame) -> DataFrame:
    """Per season with clean player rows: stints, and athletes with more than one."""
    per_athlete = stints.groupBy("season", "athlete_id").agg(F.count(F.lit(1)).alias("n"))
    per_season = per_athlete.groupBy("season").agg(
        F.sum("n").alias("stints"),
        F.count_if(F.col("n") > 1).alias("athletes"),
    )
    seasons = lines.select("season").distinct()
    return seasons.join(per_season, "season", "left").select(
        "season",
        F.coalesce("stints", F.lit(0)).cast("long").alias("stints"),
        F.coalesce("athletes", F.lit(0)).cast("long").alias("athletes"),
    )


def acquisition_counts(stints: DataFrame) -> DataFrame:
    """Stints per label and season, ranked by descending count, ties by label."""
    counts = stints.groupBy("season", "acquisition_type").agg(
        F.count(F.lit(1)).cast("long").alias("stints")
    )
    rank = F.row_number().over(
        Window.partitionBy("season").orderBy(F.desc("stints"), "acquisition_type")
    )
    return counts.withColumn("rank", rank.cast("long"))


def player_games_played(clean_player: DataFrame) -> DataFrame:
    """Games played per athlete and season over all teams.

    ``gp`` counts distinct games with minutes present; ``rows`` distinct
    games with any line; ``teams`` distinct teams among played rows. The sets
    are bounded by one athlete's games in a season.
    """
    played_game = F.when(F.col("played"), F.col("game_id"))
    played_team = F.when(F.col("played"), F.col("team_id"))
    return clean_player.groupBy("season", "athlete_id").agg(
        F.size(F.collect_set(played_game)).cast("long").alias("gp"),
        F.size(F.collect_set("game_id")).cast("long").alias("rows"),
        F.size(F.collect_set(played_team)).cast("long").alias("teams"),
    )
