"""Named queries over a feed folder: each takes (spark, folder) and returns a DataFrame.

The folder holds the raw tables as Parquet (``player_box``, ``team_box``,
``schedules``, ``player_core``, ``landing_files``). Every query plans from
the whole tables of every season found there. Queries that write (snapshots,
latest copies, the run log) write under a fresh folder inside the session's
checkpoint folder, or its warehouse folder when no checkpoint folder is set,
and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import quality
from courtline.operators.reliability import rating_outliers as outliers
from courtline.plans import feed as feeds
from courtline.plans.backfill import snapshot_backfill as backfill
from courtline.plans.feed import Feed, checkpoint_dir
from courtline.sources import audit, scans
from courtline.streaming import standings

# Labels a run is published under when the caller gives none.
DEFAULT_AS_OF = "2026-08-16"
DEFAULT_PROVIDER = "feed"
# Files that a stream over a folder takes at once.
FILES_PER_BATCH = 64


# The feed of the most recent named query, whose cached frames are released
# when the next named query builds its own.
_LAST: list[Feed] = []


def _feed(spark: SparkSession, folder: str) -> Feed:
    # Shared frames (clean facts, the opponent pairing, stints, ratings, notes)
    # feed many outputs of one query; persisting them computes each once
    # instead of re-scanning the raw tables for every consumer. Only one
    # query's frames stay cached: a released frame is still correct, as it is
    # recomputed from its lineage or read from its checkpoint.
    while _LAST:
        _LAST.pop().release()
    feed = Feed.load(spark, folder, persist=True)
    _LAST.append(feed)
    return feed


def _league(spark: SparkSession, folder: str) -> Feed:
    """The feed of whole seasons that lies beside the scattered games, in tables named ``league_``."""
    while _LAST:
        _LAST.pop().release()
    feed = Feed(spark, scans.RawTables.load(spark, folder, "league_"), persist=True)
    _LAST.append(feed)
    return feed


def _plain(spark: SparkSession, folder: str) -> Feed:
    """A feed for queries that read each frame once: nothing is cached, and scans are pruned to what they need."""
    return Feed.load(spark, folder)


def season_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Teams, player stints and stints that a run would log per season; none where validation stops it."""
    feed = _feed(spark, folder)
    passed = feed.validation_report.select("season", "passed")
    counts = feeds.season_counts(feed).join(passed, "season", "left")
    return counts.select("season", *(
        F.when(F.col("passed"), F.col(name)).otherwise(0).cast("long").alias(name) for name in ("teams", "players", "stints")
    ))


def snapshot_assemble(spark: SparkSession, folder: str) -> DataFrame:
    """Each season's snapshot as one nested row, before it is printed as JSON."""
    return _feed(spark, folder).snapshot_assemble(DEFAULT_AS_OF, DEFAULT_PROVIDER)


def output_root(spark: SparkSession, label: str) -> str:
    """A fresh output folder under the session's shared checkpoint or warehouse folder."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/courtline-{label}-{uuid.uuid4().hex}"


def player_box_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).player_scan


def team_box_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).team_scan


def schedule_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).schedule_scan


def player_core_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).core_scan


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audits the listing alone, for the seasons that its file names bear."""
    listing = spark.read.parquet(f"{folder}/landing_files.parquet")
    return audit.source_audit(spark, listing, audit.listed_seasons(listing))


def non_counting_games(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).non_counting_games


def clean_player_box(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).clean_player


def clean_team_box(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).clean_team


def turnover_repairs(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).turnover_repairs


def rookie_athletes(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).rookies


def intervention_notes(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).notes


def drop_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).drop_counts


def schema_check(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).schema_check()


def player_row_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).player_violations


def team_row_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).team_violations


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).validation_report


def validation_first_failures(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).first_failures


def stint_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).stint_boundaries


def player_stints(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).stints


def player_games_with_stint(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).games_with_stint


def multi_stint_players(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).multi_stint_players


def acquisition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).acquisition_counts


def player_games_played(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).games_played


def game_possessions(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).game_possessions


def possessions_faced(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).possessions_faced


def team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).team_ratings


def team_box_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).team_box_totals


def team_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).team_minutes


def opponent_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).opponent_totals


def team_context(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).team_context


def player_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).player_totals


def player_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).player_ratings


def stint_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).stint_ratings


def player_offense_detail(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).offense_detail


def player_defense_detail(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).defense_detail


def stint_possessions(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).stint_possessions


def league_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).league_ratings


def points_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).points_reconciliation


def worst_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).worst_reconciliation


def qa_team_count(spark: SparkSession, folder: str) -> DataFrame:
    feed = _feed(spark, folder)
    return quality.qa_team_count(feed.seasons, feed.team_ratings)


def qa_team_game_rows(spark: SparkSession, folder: str) -> DataFrame:
    feed = _feed(spark, folder)
    return quality.qa_team_game_rows(feed.seasons, feed.clean_team)


def qa_player_count(spark: SparkSession, folder: str) -> DataFrame:
    feed = _feed(spark, folder)
    return quality.qa_player_count(feed.seasons, feed.stint_ratings)


def qa_rating_envelope(spark: SparkSession, folder: str) -> DataFrame:
    return quality.qa_rating_envelope(_feed(spark, folder).team_ratings)


def qa_positive_possessions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.qa_positive_possessions(_feed(spark, folder).team_ratings)


def qa_minutes_vs_games(spark: SparkSession, folder: str) -> DataFrame:
    return quality.qa_minutes_vs_games(_feed(spark, folder).stint_ratings)


def qa_league_symmetry(spark: SparkSession, folder: str) -> DataFrame:
    return quality.qa_league_symmetry(_feed(spark, folder).league_ratings)


def qa_points_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.qa_points_reconcile(_feed(spark, folder).points_reconciliation)


def qa_duplicate_stints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.qa_duplicate_stints(_feed(spark, folder).stint_ratings)


def qa_note_flags(spark: SparkSession, folder: str) -> DataFrame:
    return quality.qa_note_flags(_feed(spark, folder).notes)


def qa_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).qa_flags


def qa_verdict(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).qa_verdict


def publish_teams(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).publish_teams


def publish_players(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).publish_players


def publish_stints(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).publish_stints


def snapshot_json(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).snapshot_json(DEFAULT_AS_OF, DEFAULT_PROVIDER)


def adjusted_team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).adjusted_team_ratings


def team_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).team_rating_history


def shrunk_stint_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _league(spark, folder).shrunk_stint_ratings


def rating_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return outliers(_league(spark, folder).shrunk_stint_ratings)


def snapshot_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end snapshots of all whole seasons, written and logged in one run."""
    return backfill(spark, scans.RawTables.load(spark, folder, "league_"), output_root(spark, "backfill"), DEFAULT_PROVIDER)


def live_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Standings after all team lines of the folder have arrived as a stream, a few files at a time."""
    tables = scans.RawTables.load(spark, folder)
    lines = spark.readStream.schema(tables.team_box.schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    root = output_root(spark, "standings")
    schedules = tables.schedules if scans.schedule_key(tables.schedules) else None
    # In braces the name is a pattern, which a stream also takes where it stands for a single file.
    above, name = scans.table_path(spark, folder, "team_box").rsplit("/", 1)
    landing = lines.parquet(f"{above}/{{{name}}}")
    standings.follow_standings(spark, landing, schedules, root).awaitTermination()
    return standings.standings(spark, root)


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return _plain(spark, folder).feed_gaps


def game_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return _league(spark, folder).game_forecasts


def playoff_odds(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 places, seen from the end of January."""
    return _league(spark, folder).playoff_odds()


def player_impact(spark: SparkSession, folder: str) -> DataFrame:
    return _league(spark, folder).player_impact


def similar_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Each season's five most alike seasons of other athletes."""
    return _league(spark, folder).similar_seasons()


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what some queries return, keyed by query name.

    Each file ``<name>.sql`` beside this module reads the raw tables as views
    named ``player_box``, ``team_box``, ``schedules`` and ``player_core``.
    """
    from importlib import resources

    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
