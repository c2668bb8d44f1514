"""Possession-based team and player ratings.

Team side. Each clean team row is paired once with the opposite row of its
game; the pairing feeds game possessions, team ratings, possessions faced and
opponent totals, so the self-join runs once and is reused. Both sides of the
pairing are hash-partitioned by (season, game_id) by the clean team box, so
the self-join adds no exchange.

Player side. Played rows are summed per (season, athlete_id, team_id), or per
stint, on the clean box's (season, athlete_id) partitioning, then joined to
one row of team context per (season, team_id). That context holds at most
30 rows per season (team ids are bounded by cleaning); adaptive execution
broadcasts it once its measured size is under the broadcast threshold. Ratings come from season sums, never per-game averages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import first_by_game, sum0
from courtline.functions.formulas import (
    defense_stages,
    game_possessions_expr,
    merged_levels,
    offense_stages,
    rate_stages,
)
from courtline.schemas import EPS

# Short names of the team stats a pairing carries, from both sides.
_PAIR_STATS = {
    "fg": "field_goals_made",
    "fga": "field_goals_attempted",
    "ft": "free_throws_made",
    "fta": "free_throws_attempted",
    "orb": "offensive_rebounds",
    "drb": "defensive_rebounds",
    "tov": "possession_turnovers",
}


def paired_team_rows(clean_team: DataFrame) -> DataFrame:
    """Each clean team row joined to the row of its opponent in the same game.

    Adds the opponent's stats as ``opp_<short>``, its score as
    ``opp_team_score`` and the game's possessions as ``poss``. A row with no
    opposite row is dropped; a pair found twice yields two rows.
    """
    own = clean_team.select(
        "season", "game_id", "game_date", "team_id", "opponent_team_id",
        "team_display_name", "team_abbreviation", "team_color", "team_alternate_color",
        "team_score", "opponent_team_score",
        *[F.col(src).alias(short) for short, src in _PAIR_STATS.items()],
    )
    other = clean_team.select(
        "season", "game_id",
        F.col("team_id").alias("opponent_team_id"),
        F.col("opponent_team_id").alias("__opp_of_opp"),
        F.col("team_score").alias("opp_team_score"),
        *[F.col(src).alias(f"opp_{short}") for short, src in _PAIR_STATS.items()],
    ).drop("__opp_of_opp")
    paired = own.join(other, ["season", "game_id", "opponent_team_id"], "inner")
    return paired.withColumn("poss", game_possessions_expr())


def game_possessions(paired: DataFrame) -> DataFrame:
    """Estimated possessions of each game on each paired row."""
    return paired.select("season", "game_id", "team_id", "opponent_team_id", "poss")


def possessions_faced(paired: DataFrame) -> DataFrame:
    """Per team and season, the summed possessions of its opponents in paired games.

    Both rows of a pair carry the game's possessions, so the opponent's
    estimate is read from the pair itself rather than by joining again.
    """
    return paired.groupBy("season", "team_id").agg(F.sum("poss").alias("opp_poss"))


def team_ratings(paired: DataFrame) -> DataFrame:
    """Offensive, defensive and net rating and pace per team and season.

    Names and colours are the first non-null values in game order; ``gp``
    counts distinct games, in a set that one team's season bounds; ``opp_pts``
    sums the row's own opponent score.
    """
    totals = paired.groupBy("season", "team_id").agg(
        first_by_game("team_display_name").alias("name"),
        first_by_game("team_abbreviation").alias("abbr"),
        first_by_game("team_color").alias("primary_color"),
        first_by_game("team_alternate_color").alias("secondary_color"),
        F.size(F.collect_set("game_id")).cast("long").alias("gp"),
        sum0(F.col("team_score").cast("double")).alias("pts"),
        sum0(F.col("opponent_team_score").cast("double")).alias("opp_pts"),
        sum0("poss").alias("poss"),
        # Possessions faced: the pair's own estimate, as in possessions_faced.
        sum0("poss").alias("opp_poss"),
    )
    c = F.col
    return totals.withColumns({
        "off_rtg": 100 * c("pts") / (c("poss") + EPS),
        "def_rtg": 100 * c("opp_pts") / (c("opp_poss") + EPS),
    }).withColumns({
        "net_rtg": c("off_rtg") - c("def_rtg"),
        "pace": c("poss") / (c("gp") + EPS),
    })


def team_box_totals(clean_team: DataFrame) -> DataFrame:
    """Season sums of each team's own box stats, paired or not; all-null sums are 0."""
    sums = {
        "team_fg": "field_goals_made",
        "team_fga": "field_goals_attempted",
        "team_3p": "three_point_field_goals_made",
        "team_ft": "free_throws_made",
        "team_fta": "free_throws_attempted",
        "team_orb": "offensive_rebounds",
        "team_drb": "defensive_rebounds",
        "team_ast": "assists",
        "team_tov": "possession_turnovers",
        "team_pf": "fouls",
        "team_pts": "team_score",
        "team_blk": "blocks",
        "team_stl": "steals",
    }
    return clean_team.groupBy("season", "team_id").agg(
        *[sum0(F.col(src).cast("double")).alias(name) for name, src in sums.items()]
    )


def team_minutes(clean_player: DataFrame) -> DataFrame:
    """Season sum of player minutes per team; 0 when every value is missing."""
    return clean_player.groupBy("season", "team_id").agg(sum0("minutes").alias("team_mp"))


def opponent_totals(paired: DataFrame) -> DataFrame:
    """Season sums of the opponents' box stats over paired rows; nulls count as 0."""
    names = ["fg", "fga", "ft", "fta", "orb", "drb", "tov"]
    return paired.groupBy("season", "team_id").agg(
        *[sum0(F.coalesce(F.col(f"opp_{n}"), F.lit(0.0))).alias(f"opp_{n}") for n in names],
        sum0(F.coalesce(F.col("opp_team_score"), F.lit(0)).cast("double")).alias("opp_pts"),
    )


def team_context(box_totals: DataFrame, minutes: DataFrame, opp_totals: DataFrame,
                 ratings: DataFrame) -> DataFrame:
    """One context row per (season, team_id); a team missing from any input is absent."""
    keys = ["season", "team_id"]
    return (
        minutes.join(box_totals, keys, "inner")
        .join(opp_totals, keys, "inner")
        .join(ratings.select(*keys, F.col("poss").alias("team_poss")), keys, "inner")
        .select(
            *keys, "team_mp", "team_fg", "team_fga", "team_3p", "team_ft", "team_fta",
            "team_orb", "team_drb", "team_ast", "team_tov", "team_pf", "team_pts",
            "team_blk", "team_stl", "opp_fg", "opp_fga", "opp_ft", "opp_fta", "opp_orb",
            "opp_drb", "opp_tov", "opp_pts", "team_poss",
        )
    )


_PLAYER_SUMS = {
    "mp": "minutes",
    "fg": "field_goals_made",
    "fga": "field_goals_attempted",
    "tp": "three_point_field_goals_made",
    "ft": "free_throws_made",
    "fta": "free_throws_attempted",
    "orb": "offensive_rebounds",
    "drb": "defensive_rebounds",
    "ast": "assists",
    "stl": "steals",
    "blk": "blocks",
    "tov": "turnovers",
    "pf": "fouls",
    "pts": "points",
}


def game_line_totals(played_rows: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Totals of played rows per ``keys``, and any further aggregates.

    Name, position and jersey are the first non-null values in game order;
    ``gp`` counts distinct games; every sum of only missing values is 0. The
    games are counted in a set, bounded by one athlete's season, as a distinct
    count would group every row once more by its game.
    """
    return played_rows.groupBy(*keys).agg(
        first_by_game("athlete_display_name").alias("name"),
        first_by_game("athlete_position_abbreviation").alias("position"),
        first_by_game("athlete_jersey").alias("jersey"),
        F.size(F.collect_set("game_id")).cast("long").alias("gp"),
        *[sum0(src).alias(short) for short, src in _PLAYER_SUMS.items()],
        *more,
    )


def player_totals(played_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Season totals of played rows per ``keys`` (which include season, athlete and team).

    Rows with a null key are left out.
    """
    return game_line_totals(played_rows.where("played"), keys).dropna(subset=keys)


def _staged(df: DataFrame, levels: list[list[tuple[str, Column]]]) -> DataFrame:
    """Adds each level of terms with one projection."""
    for level in levels:
        df = df.withColumns(dict(level))
    return df


def rated_players(totals: DataFrame, context: DataFrame) -> DataFrame:
    """Player totals left-joined to team context with every rating term added.

    Without context every rating term is null. Each term is a named column,
    so the audit views can select intermediate terms.
    """
    # The context holds at most 30 rows per season. No hint is given: adaptive
    # execution measures the materialized context and broadcasts it when it is
    # under the session's broadcast threshold, else keeps the shuffled join.
    ctx = context.withColumn("has_context", F.lit(True))
    joined = totals.join(ctx, ["season", "team_id"], "left").withColumn(
        "has_context", F.coalesce("has_context", F.lit(False))
    )
    rated = _staged(joined, merged_levels(offense_stages(), defense_stages()))
    no_ctx = ~F.col("has_context")
    rated = rated.withColumns({
        name: F.when(no_ctx, F.lit(None).cast("double")).otherwise(F.col(name))
        for name in ("q_assist", "poss", "off_rtg", "def_rtg")})
    return _staged(rated, rate_stages())


RATING_COLUMNS = (
    "name", "position", "jersey", "gp", "mp", "pts", "q_assist", "poss",
    "off_rtg", "def_rtg", "net_rtg", "ts_pct", "min_per_game",
)


def player_ratings(rated: DataFrame) -> DataFrame:
    """Ratings per (season, athlete_id, team_id)."""
    return rated.select("season", "athlete_id", "team_id", *RATING_COLUMNS)


def stint_ratings(rated_stints: DataFrame) -> DataFrame:
    """Ratings per stint, the published player grain."""
    return rated_stints.select("season", "stint_id", "athlete_id", "team_id", *RATING_COLUMNS)


def player_offense_detail(rated: DataFrame) -> DataFrame:
    """Intermediate offensive terms of each rating that has team context."""
    return rated.where("has_context").select(
        "season", "athlete_id", "team_id", "floor_share", "q_assist", "own_credit",
        "mate_eff", "orb_w", "keep", "scoring", "poss", "produced", "off_rtg",
    )


def player_defense_detail(rated: DataFrame) -> DataFrame:
    """Intermediate defensive terms of each rating that has team context."""
    return rated.where("has_context").select(
        "season", "athlete_id", "team_id", "miss_w", "stops_own", "stops_shared",
        "stop_pct", "team_def", "def_rtg",
    )


def stint_possessions(stints: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each stint with the possessions of its rating; 0.0 when absent or null."""
    poss = ratings.groupBy("season", "stint_id").agg(F.first("poss", ignorenulls=True).alias("poss"))
    return stints.select("season", "stint_id").join(poss, ["season", "stint_id"], "left").select(
        "season", "stint_id", F.coalesce("poss", F.lit(0.0)).alias("poss")
    )


def league_ratings(teams: DataFrame) -> DataFrame:
    """League offensive and defensive rating per season, with no epsilon."""
    return teams.groupBy("season").agg(
        F.try_divide(100 * F.sum("pts"), F.sum("poss")).alias("league_off_rtg"),
        F.try_divide(100 * F.sum("opp_pts"), F.sum("opp_poss")).alias("league_def_rtg"),
    )


def points_reconciliation(teams: DataFrame, stint_rows: DataFrame) -> DataFrame:
    """Per rated team, the gap between summed player points and team points.

    A team without player rows counts as 0 player points; ``fraction`` is
    null when the team scored nothing.
    """
    player_pts = stint_rows.groupBy("season", "team_id").agg(sum0("pts").alias("player_pts"))
    joined = teams.select("season", "team_id", "pts").join(player_pts, ["season", "team_id"], "left")
    gap = F.abs(F.coalesce("player_pts", F.lit(0.0)) - F.col("pts"))
    return joined.select(
        "season", "team_id", "pts",
        F.coalesce("player_pts", F.lit(0.0)).alias("player_pts"),
        gap.alias("abs_gap"),
        F.when(F.col("pts") != 0, gap / F.col("pts")).alias("fraction"),
    )
