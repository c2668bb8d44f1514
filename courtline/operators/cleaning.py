"""Cleaning of the raw feed: drops, repairs and the counts of both.

Each raw row meets the cleaning rules in a fixed order, and the first rule
that applies is the one it is counted under: exact repeats, then season
type, then non-counting games, then exhibition teams, then (players only)
rows without an athlete id. NaN in a floating column counts as missing
before any rule runs.

Plan shape. The row rules are filters on the scan, so they are evaluated
before any shuffle and the season-type and team-id filters are pushed into
the Parquet reader. The non-counting games are a small key set (a few games
per season); the join carries no hint, so the planner broadcasts it from
its estimated size and adaptive execution re-checks the measured size,
keeping a shuffled join when it is large. Only then are rows shuffled to remove
exact repeats; player rows are hash-partitioned by (season, athlete_id) and
team rows by (season, game_id), which are the keys of the stint window and
of the opponent pairing, so those later operators need no further exchange.
Player rows are compared by a 128-bit hash of the whole raw row, so only the
columns that a query uses are shuffled, and one sort, which can spill, both
finds the repeats and puts games in the order that the stint window needs.
Drop counts read the raw table once: they shuffle the hash of each row
with its drop reason, and never the row itself.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.columns import LINE_HASH, with_line_hash
from courtline.schemas import (
    NON_COUNTING_TYPE_IDS,
    PLAYER_BOX_FIELDS,
    REAL_TEAM_MAX,
    REAL_TEAM_MIN,
    SEASON_TYPE_REGULAR,
    TEAM_BOX_FIELDS,
)
from courtline.sources.scans import nan_free, schedule_scan, season_filter, typed

TEAM_CLEAN_COLUMNS = tuple(f[0] for f in TEAM_BOX_FIELDS if f[0] != "season_type")

# Drop reasons in the order they are tested.
PLAYER_REASONS = (
    "repeated",
    "non_regular_season",
    "non_counting_game",
    "exhibition_team",
    "null_athlete_id",
)
TEAM_REASONS = PLAYER_REASONS[:-1]


def non_counting_games(spark: SparkSession, schedules: DataFrame | None,
                       seasons: Iterable[int] | None = None) -> DataFrame:
    """Distinct (season, game_id) that any schedule row types as all-star or cup final.

    Repeated and superseded schedule rows do not matter: one such row marks
    the game. Empty when the schedule is absent or has no key or type column.
    """
    schedule = schedule_scan(spark, schedules, seasons)
    return (
        schedule.where(F.col("game_id").isNotNull())
        .where(F.col("type_id").isin(list(NON_COUNTING_TYPE_IDS)))
        .select("season", "game_id")
        .distinct()
    )


def _real(team: str) -> Column:
    return F.col(team).between(REAL_TEAM_MIN, REAL_TEAM_MAX)


def _prepared(raw: DataFrame, seasons: Iterable[int] | None, athlete: bool) -> DataFrame:
    """Raw rows of the requested seasons, NaN as null, athlete ids as longs.

    Every raw column is kept, so exact repeats are judged on the whole row.
    """
    rows = nan_free(season_filter(raw, seasons))
    if athlete and "athlete_id" in rows.columns:
        rows = rows.withColumn("athlete_id", typed(rows, "athlete_id", T.LongType()))
    return rows


# Each rule pairs the condition that keeps a row with its drop reason. A
# missing season type or team id does not keep a row. Keep conditions are
# plain comparisons, so the reader can push them into the Parquet scan.
def _regular() -> Column:
    return F.col("season_type") == SEASON_TYPE_REGULAR


def _player_keeps() -> list[tuple[str, Column]]:
    return [
        ("non_regular_season", _regular()),
        ("exhibition_team", _real("team_id")),
        ("null_athlete_id", F.col("athlete_id").isNotNull()),
    ]


def _team_keeps() -> list[tuple[str, Column]]:
    return [
        ("non_regular_season", _regular()),
        ("exhibition_team", _real("team_id") & _real("opponent_team_id")),
    ]


def _dropped(keep: Column) -> Column:
    return ~F.coalesce(keep, F.lit(False))


def _player_rules(non_counting: Column) -> list[tuple[str, Column]]:
    keeps = dict(_player_keeps())
    return [
        ("non_regular_season", _dropped(keeps["non_regular_season"])),
        ("non_counting_game", non_counting),
        ("exhibition_team", _dropped(keeps["exhibition_team"])),
        ("null_athlete_id", _dropped(keeps["null_athlete_id"])),
    ]


def _team_rules(non_counting: Column) -> list[tuple[str, Column]]:
    keeps = dict(_team_keeps())
    return [
        ("non_regular_season", _dropped(keeps["non_regular_season"])),
        ("non_counting_game", non_counting),
        ("exhibition_team", _dropped(keeps["exhibition_team"])),
    ]


def _keep(rows: DataFrame, keeps, excluded: DataFrame | None) -> DataFrame:
    """Rows no rule drops; the non-counting rule is an anti join."""
    for _, keep in keeps:
        rows = rows.where(keep)
    if excluded is not None:
        rows = rows.join(excluded,
                         ["season", "game_id"], "left_anti")
    return rows


# Clean player columns lead with the game and team keys, then the athlete.
_PLAYER_KEY_ORDER = ("season", "game_id", "game_date", "team_id", "opponent_team_id")


def _player_projection(df: DataFrame, *more: str) -> DataFrame:
    fields = {f[0]: f for f in PLAYER_BOX_FIELDS if f[0] != "season_type"}
    order = list(_PLAYER_KEY_ORDER) + [n for n in fields if n not in _PLAYER_KEY_ORDER]
    return df.select(
        *[typed(df, n, fields[n][1]) for n in order],
        F.col("minutes").isNotNull().alias("played"),
        *more,
    )


def _team_projection(df: DataFrame, *more: str) -> DataFrame:
    def prefixed(name: str) -> Column:
        c = typed(df, name, T.StringType())
        return F.when(F.length(c) > 0, F.concat(F.lit("#"), c)).alias(name)

    cols = []
    for f in TEAM_BOX_FIELDS:
        if f[0] == "season_type":
            continue
        cols.append(prefixed(f[0]) if f[0] in ("team_color", "team_alternate_color")
                    else typed(df, f[0], f[1]))
    out = df.select(*cols, *more)
    return out.withColumns({
        "possession_turnovers": F.greatest("total_turnovers", "turnovers"),
        "turnovers_repaired": F.coalesce(F.col("total_turnovers") < F.col("turnovers"), F.lit(False)),
    })


def _each_once(lines: DataFrame, *keys: str) -> DataFrame:
    """One row of each distinct line, told by its hash, sorted by ``keys``."""
    line = Window.partitionBy(*keys, *LINE_HASH)
    copy = F.row_number().over(line.orderBy(LINE_HASH[0]))
    return lines.withColumn("__copy", copy).where(F.col("__copy") == 1).drop("__copy", *LINE_HASH)


def clean_player_box(spark: SparkSession, raw_player: DataFrame, schedules: DataFrame | None,
                     seasons: Iterable[int] | None = None, only: Column | None = None) -> DataFrame:
    """Regular-season player lines of real teams with an athlete id, each distinct row once.

    Without a usable schedule every game is kept. The opponent is not
    checked, so a real team's players in an exhibition stay. ``played`` is
    true when minutes are present, 0 included; ``did_not_play`` is ignored.
    ``only`` is a condition on the clean columns; other lines are left out
    before any is shuffled. The result is hash-partitioned by (season, athlete_id).
    """
    excluded = non_counting_games(spark, schedules, seasons) if schedules is not None else None
    rows = _prepared(raw_player, seasons, athlete=True)
    kept = with_line_hash(_keep(rows, _player_keeps(), excluded))
    lines = _player_projection(kept, *LINE_HASH)
    wanted = lines if only is None else lines.where(only)
    # Sorted as athletes play their games.
    return _each_once(wanted.repartition("season", "athlete_id"), "season", "athlete_id", "game_date", "game_id", "team_id")


def marked_player_lines(spark: SparkSession, raw_player: DataFrame, schedules: DataFrame | None,
                        seasons: Iterable[int] | None = None) -> DataFrame:
    """Every raw player line, repeats included, with the ``reason`` it is dropped for; null if it stays.

    Columns and partitioning are those of ``clean_player_box``, and the line's hash.
    Lines without an athlete get a negative id of their game, so that they do not all meet in one place.
    """
    excluded = non_counting_games(spark, schedules, seasons) if schedules is not None else None
    rows, flag = _flagged(with_line_hash(_prepared(raw_player, seasons, athlete=True)), excluded)
    marked = rows.withColumn("reason", _first_reason(_player_rules(flag)))
    keyed = marked.withColumn("athlete_id", F.coalesce("athlete_id", -1 - F.col("game_id")))
    return _player_projection(keyed, *LINE_HASH, "reason").repartition("season", "athlete_id")


def counting_team_lines(spark: SparkSession, raw_team: DataFrame, schedules: DataFrame | None,
                        seasons: Iterable[int] | None = None) -> DataFrame:
    """Raw regular-season team lines between real teams, repeats included; ``raw_team`` may be a stream."""
    excluded = non_counting_games(spark, schedules, seasons) if schedules is not None else None
    return _keep(_prepared(raw_team, seasons, athlete=False), _team_keeps(), excluded)


def clean_team_box(spark: SparkSession, raw_team: DataFrame, schedules: DataFrame | None,
                   seasons: Iterable[int] | None = None) -> DataFrame:
    """Regular-season team lines between real teams, each distinct row once.

    Adds ``possession_turnovers`` (the larger of the reported total and the
    players' turnovers) and ``turnovers_repaired``; prefixes '#' to both
    colours as given, turning null or empty colours into null. Originals are
    kept. The result is hash-partitioned by (season, game_id).
    """
    kept = with_line_hash(counting_team_lines(spark, raw_team, schedules, seasons))
    lines = _team_projection(kept, *LINE_HASH).repartition("season", "game_id")
    return _each_once(lines, "season", "game_id")


def _first_reason(rules) -> Column:
    reason = F.lit(None).cast("string")
    for name, bad in reversed(rules):
        reason = F.when(F.coalesce(bad, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def _flagged(rows: DataFrame, excluded: DataFrame | None) -> tuple[DataFrame, Column]:
    """The rows, and a column that is true for those of non-counting games."""
    if excluded is None:
        return rows, F.lit(False)
    joined = rows.join(excluded.withColumn("__non_counting", F.lit(True)), ["season", "game_id"], "left")
    return joined, F.coalesce(F.col("__non_counting"), F.lit(False))


def _tallies(rows: DataFrame, rules, excluded: DataFrame | None,
             table_name: str, by: tuple[str, ...] = ("season",)) -> DataFrame:
    """Counts every row once: copies beyond the first as repeated, the first under its reason."""
    rows, flag = _flagged(with_line_hash(rows), excluded)
    reasons = (
        rows.groupBy(*by, *LINE_HASH, _first_reason(rules(flag)).alias("reason"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy(*by, "reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("copies").alias("copies"))
    )
    repeated = F.struct(F.lit("repeated").alias("reason"), (F.col("copies") - F.col("lines")).alias("rows"))
    first = F.struct(F.col("reason"), F.col("lines").alias("rows"))
    return (
        reasons.select(*by, F.inline(F.array(repeated, first)))
        .where(F.col("reason").isNotNull() & (F.col("rows") > 0))
        .groupBy(*by, F.lit(table_name).alias("table_name"), "reason")
        .agg(F.sum("rows").alias("rows"))
    )


def player_drop_counts(spark: SparkSession, raw_player: DataFrame, schedules: DataFrame | None,
                       seasons: Iterable[int] | None = None,
                       by: tuple[str, ...] = ("season",)) -> DataFrame:
    """Raw player rows removed by each rule, per season: (season, table_name, reason, rows).

    ``by`` names finer groups: columns of the raw rows.
    """
    excluded = non_counting_games(spark, schedules, seasons) if schedules is not None else None
    rows = _prepared(raw_player, seasons, athlete=True)
    return _tallies(rows, _player_rules, excluded, "player_box", by)


def tallied_player_drops(tally: DataFrame) -> DataFrame:
    """The rows of ``player_drop_counts`` per season, from numbers of ``lines`` by drop ``reason``."""
    dropped = tally.where(F.col("reason").isNotNull())
    return dropped.groupBy("season", F.lit("player_box").alias("table_name"), "reason").agg(F.sum("lines").alias("rows"))


def team_drop_counts(spark: SparkSession, raw_team: DataFrame, schedules: DataFrame | None,
                     seasons: Iterable[int] | None = None) -> DataFrame:
    """Raw team rows removed by each rule, per season: (season, table_name, reason, rows)."""
    excluded = non_counting_games(spark, schedules, seasons) if schedules is not None else None
    rows = _prepared(raw_team, seasons, athlete=False)
    return _tallies(rows, _team_rules, excluded, "team_box")


def turnover_repairs(clean_team: DataFrame) -> DataFrame:
    """Clean team lines whose reported total turnovers fall below the players' turnovers."""
    return clean_team.where("turnovers_repaired").select(
        "season",
        "game_id",
        "team_id",
        "total_turnovers",
        "turnovers",
        F.col("possession_turnovers").alias("repaired_turnovers"),
    )


def rookie_athletes(player_core: DataFrame) -> DataFrame:
    """Distinct (season, athlete_id) drafted the year before the season ends.

    ``player_core`` is the scanned athlete dimension; any qualifying row
    makes the athlete a rookie, whatever its repeats say.
    """
    return (
        player_core.where(F.col("athlete_id").isNotNull())
        .where(F.col("draft_year") == F.col("season") - 1)
        .select("season", "athlete_id")
        .distinct()
    )
