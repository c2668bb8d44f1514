"""Data-quality checks, the flags they raise and each season's verdict.

Each check returns flag rows (season, check, severity, detail, extras) for
the requested seasons. Checks that concern the population of a season join
from the requested seasons, so an empty season still raises its flags. All
inputs here hold at most a few hundred rows per season (teams, stints,
notes), and every check is an aggregate keyed by season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import season_ordinal

EXPECTED_TEAMS = 30
TEAM_GAME_ROWS = (2400, 2500)
RATING_BAND = (90.0, 140.0)
MINUTES_PER_GAME = 48.0
MINUTES_SLACK = 1e-6
SYMMETRY_TOLERANCE = 0.05
RECONCILE_ERROR = 0.02
RECONCILE_WARN = 0.0005
# Confidence lost per error and per warning, and the pass mark.
ERROR_PENALTY = 0.35
WARN_PENALTY = 0.15
PASS_CONFIDENCE = 0.5

# Checks in the order a season's flags are listed.
CHECK_ORDER = (
    ("team_count", "error"),
    ("team_game_row_count", "warn"),
    ("player_count", "error"),
    ("team_off_rtg_envelope", "error"),
    ("team_def_rtg_envelope", "error"),
    ("team_possessions_positive", "error"),
    ("player_minutes_vs_games", "warn"),
    ("league_rating_symmetry", "error"),
    ("team_player_points_reconcile", "error"),
    ("team_player_points_reconcile", "warn"),
    ("duplicate_stint_rows", "error"),
    ("provider_data_repaired", "warn"),
    ("schedule_metadata_unavailable", "warn"),
)

FLAG_COLUMNS = ("season", "check", "severity", "detail")


def _flag(check: str, severity: str, detail: Column, *extras: Column) -> list[Column]:
    return [F.col("season"), F.lit(check).alias("check"), F.lit(severity).alias("severity"),
            detail.alias("detail"), *extras]


def _count_per_season(seasons: DataFrame, df: DataFrame, name: str) -> DataFrame:
    counts = df.groupBy("season").agg(F.count(F.lit(1)).alias(name))
    return seasons.join(counts, "season", "left").withColumn(
        name, F.coalesce(F.col(name), F.lit(0)).cast("long"))


def qa_team_count(seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """Error when a season's rated team count is not exactly 30, including 0."""
    n = _count_per_season(seasons, teams, "n")
    return n.where(F.col("n") != EXPECTED_TEAMS).select(*_flag(
        "team_count", "error",
        F.format_string(f"%d of {EXPECTED_TEAMS} teams have rows", "n")))


def qa_team_game_rows(seasons: DataFrame, clean_team: DataFrame) -> DataFrame:
    """Warning when a season's clean team row count lies outside 2,400-2,500."""
    lo, hi = TEAM_GAME_ROWS
    n = _count_per_season(seasons, clean_team, "n")
    return n.where(~F.col("n").between(lo, hi)).select(*_flag(
        "team_game_row_count", "warn",
        F.format_string(f"team-game rows %d outside {lo}-{hi}", "n")))


def qa_player_count(seasons: DataFrame, stint_rows: DataFrame) -> DataFrame:
    """Error for a season with no rated players."""
    rated = stint_rows.select("season").distinct()
    return seasons.join(rated, "season", "left_anti").select(*_flag(
        "player_count", "error", F.lit("no player ratings")))


def qa_rating_envelope(teams: DataFrame) -> DataFrame:
    """Errors for team offensive or defensive ratings outside 90-140, listing the teams."""
    lo, hi = RATING_BAND
    out = None
    for column in ("off_rtg", "def_rtg"):
        check = f"team_{column}_envelope"
        bad = teams.where(~F.col(column).between(lo, hi)).groupBy("season").agg(
            F.array_sort(F.collect_list(F.col("team_id").cast("long"))).alias("teams"))
        flags = bad.select(*_flag(
            check, "error",
            F.format_string(f"{column} outside {lo:g}-{hi:g} for teams %s",
                            F.array_join("teams", ", ")),
            F.col("teams")))
        out = flags if out is None else out.unionByName(flags)
    return out


def qa_positive_possessions(teams: DataFrame) -> DataFrame:
    """Error when any team of a season has non-positive possessions."""
    n = teams.groupBy("season").agg(F.count_if(F.col("poss") <= 0).alias("teams_affected"))
    return n.where(F.col("teams_affected") > 0).select(*_flag(
        "team_possessions_positive", "error",
        F.format_string("%d teams with possessions <= 0", "teams_affected"),
        F.col("teams_affected").cast("long").alias("teams_affected")))


def qa_minutes_vs_games(stint_rows: DataFrame) -> DataFrame:
    """Warning when a rated row logs more minutes than 48 per game allows."""
    over = F.col("mp") > F.col("gp") * MINUTES_PER_GAME + MINUTES_SLACK
    n = stint_rows.groupBy("season").agg(F.count_if(over).alias("rows_affected"))
    return n.where(F.col("rows_affected") > 0).select(*_flag(
        "player_minutes_vs_games", "warn",
        F.format_string("%d rated rows above 48 minutes per game", "rows_affected"),
        F.col("rows_affected").cast("long").alias("rows_affected")))


def qa_league_symmetry(league: DataFrame) -> DataFrame:
    """Error when league offensive and defensive ratings differ by more than 0.05."""
    gap = F.abs(F.col("league_off_rtg") - F.col("league_def_rtg"))
    return league.where(gap > SYMMETRY_TOLERANCE).select(*_flag(
        "league_rating_symmetry", "error",
        F.format_string("league off %.3f vs def %.3f", "league_off_rtg", "league_def_rtg"),
        F.round("league_off_rtg", 3).alias("league_off_rtg"),
        F.round("league_def_rtg", 3).alias("league_def_rtg")))


def _band() -> Column:
    f = F.col("fraction")
    return F.when(f > RECONCILE_ERROR, F.lit("error")).when(f > RECONCILE_WARN, F.lit("warn"))


def worst_reconciliation(recon: DataFrame) -> DataFrame:
    """Per season and band, the team with the largest fraction, ties to the lowest id."""
    banded = recon.withColumn("severity", _band()).where(F.col("severity").isNotNull())
    key = F.struct(F.col("fraction"), (-F.col("team_id")).alias("neg_team"))
    worst = banded.groupBy("season", "severity").agg(
        F.max_by(F.struct("team_id", "abs_gap", "fraction"), key).alias("w"),
        F.count(F.lit(1)).alias("teams"),
    )
    return worst.select("season", "severity", "w.team_id", "w.abs_gap", "w.fraction", "teams")


def qa_points_reconcile(recon: DataFrame) -> DataFrame:
    """Flags per season and band for teams whose players' points miss the team's."""
    worst = worst_reconciliation(recon)
    return worst.select(
        "season", F.lit("team_player_points_reconcile").alias("check"), "severity",
        F.format_string("%d teams off by more than the %s band; worst team %d (%.5f)",
                        "teams", "severity", "team_id", "fraction").alias("detail"),
        F.col("teams").cast("long").alias("teams"),
        F.col("team_id").alias("worst_team_id"),
        F.col("abs_gap").alias("worst_absolute_points"),
        F.round("fraction", 5).alias("worst_fraction"),
    )


def qa_duplicate_stints(stint_rows: DataFrame) -> DataFrame:
    """Error when a season has more rated rows than distinct stint ids."""
    n = stint_rows.groupBy("season").agg(
        (F.count(F.lit(1)) - F.count_distinct("stint_id")).alias("extra_rows"))
    return n.where(F.col("extra_rows") > 0).select(*_flag(
        "duplicate_stint_rows", "error",
        F.format_string("%d rated rows repeat a stint id", "extra_rows"),
        F.col("extra_rows").cast("long").alias("extra_rows")))


def qa_note_flags(notes: DataFrame) -> DataFrame:
    """Warnings from turnover-repair and missing-schedule notes; no other note flags."""
    repaired = notes.where(F.col("kind") == "repaired_underreported_total_turnovers").select(*_flag(
        "provider_data_repaired", "warn",
        F.format_string("%d team rows had total turnovers below the players' sum", "count"),
        F.col("count").cast("long").alias("repairs")))
    missing = notes.where(F.col("kind") == "schedule_metadata_unavailable").select(*_flag(
        "schedule_metadata_unavailable", "warn",
        F.lit("no usable schedule; non-counting games could not be dropped"),
        F.lit(None).cast("long").alias("repairs")))
    return repaired.unionByName(missing)


# ``teams`` is a list of team ids in one check and a number of teams in another.
_EXTRAS = (
    ("teams", "variant"), ("teams_affected", "bigint"), ("rows_affected", "bigint"),
    ("league_off_rtg", "double"), ("league_def_rtg", "double"), ("worst_team_id", "bigint"),
    ("worst_absolute_points", "double"), ("worst_fraction", "double"), ("extra_rows", "bigint"),
    ("repairs", "bigint"),
)


def _with_extras(df: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in FLAG_COLUMNS]
    for name, dtype in _EXTRAS:
        if name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def qa_flags_detailed(seasons: DataFrame, clean_team: DataFrame, teams: DataFrame,
                      stint_rows: DataFrame, league: DataFrame, recon: DataFrame,
                      notes: DataFrame) -> DataFrame:
    """Every flag of every requested season with its extras, numbered in check order.

    Seasons that were not requested raise no flags.
    """
    parts = [
        qa_team_count(seasons, teams),
        qa_team_game_rows(seasons, clean_team),
        qa_player_count(seasons, stint_rows),
        qa_rating_envelope(teams),
        qa_positive_possessions(teams),
        qa_minutes_vs_games(stint_rows),
        qa_league_symmetry(league),
        qa_points_reconcile(recon),
        qa_duplicate_stints(stint_rows),
        qa_note_flags(notes),
    ]
    flags = None
    for part in parts:
        part = _with_extras(part)
        flags = part if flags is None else flags.unionByName(part)
    flags = flags.join(seasons, "season", "left_semi")
    order = F.create_map(*[x for i, (check, sev) in enumerate(CHECK_ORDER)
                           for x in (F.lit(f"{check}/{sev}"), F.lit(i))])
    position = order[F.concat_ws("/", "check", "severity")]
    return flags.withColumn("ordinal", season_ordinal([position, F.col("detail")]))


def qa_flags(detailed: DataFrame) -> DataFrame:
    """All flags of each season as (season, ordinal, check, severity, detail)."""
    return detailed.select("season", "ordinal", "check", "severity", "detail")


def qa_verdict(seasons: DataFrame, flags: DataFrame) -> DataFrame:
    """Confidence and pass or fail per requested season, with or without flags.

    confidence = max(0, round(1 - 0.35 * errors - 0.15 * warnings, 4));
    a season passes with no errors and a confidence of at least 0.5.
    """
    counts = flags.groupBy("season").agg(
        F.count_if(F.col("severity") == "error").alias("errors"),
        F.count_if(F.col("severity") == "warn").alias("warnings"),
    )
    v = seasons.join(counts, "season", "left").select(
        "season",
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        F.coalesce("warnings", F.lit(0)).cast("long").alias("warnings"),
    )
    score = F.round(F.lit(1.0) - ERROR_PENALTY * F.col("errors") - WARN_PENALTY * F.col("warnings"), 4)
    v = v.withColumn("confidence", F.greatest(F.lit(0.0), score))
    return v.withColumn("passed", (F.col("errors") == 0) & (F.col("confidence") >= PASS_CONFIDENCE))
