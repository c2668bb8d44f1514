"""One feed folder's plan: every operator's DataFrame, built once and shared.

``Feed`` wires the operators together for the requested seasons. Each
attribute is a lazily built DataFrame, so asking for ``team_ratings`` plans
only what team ratings need, and frames used by several outputs (the clean
team lines, the totals of player lines, the opponent pairing, the rated stints)
are built once. With ``persist=True`` those shared frames are persisted, or
checkpointed to the session's checkpoint folder, so a job that runs several
actions computes them once and the rows it checks are the rows it writes.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.columns import any_broken
from courtline.operators import (
    cleaning,
    forecasts,
    gaps,
    impact,
    notes,
    publish,
    quality,
    ratings,
    reliability,
    similarity,
    stints,
    strength,
    validation,
)
from courtline.schemas import BROADCAST_THRESHOLD_BYTES
from courtline.sources import scans
from courtline.sources.audit import source_audit
from courtline.sources.scans import RawTables


def tune_session(spark: SparkSession) -> None:
    """Session settings the plans rely on.

    The row rules put dozens of predicates over aliased columns into one
    plan, and inferring constraints over them grows without bound in the
    optimizer, so constraint propagation is turned off. Adaptive execution
    stays on, so joins and partition counts are re-planned from run-time sizes;
    a join side is broadcast only when its measured size is under the
    threshold, so small key sets and team context are broadcast and anything
    larger keeps a shuffled join. Persisted frames are re-planned too, or each
    reader of a small one would start a task for every shuffle partition.
    Aggregations that collect games keep more groups before they sort their
    rows once more; a task's groups hold no more games than it has rows.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", str(BROADCAST_THRESHOLD_BYTES))
    spark.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    spark.conf.set("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "4096")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


class Feed:
    """Every derived frame of one feed folder for the requested seasons."""

    def __init__(self, spark: SparkSession, tables: RawTables,
                 seasons: Iterable[int] | None = None, persist: bool = False) -> None:
        tune_session(spark)
        self.spark = spark
        self.tables = tables
        self.season_list = None if seasons is None else sorted({int(s) for s in seasons})
        self.persist = persist
        self._kept: list[DataFrame] = []

    @classmethod
    def load(cls, spark: SparkSession, root: str, seasons: Iterable[int] | None = None,
             persist: bool = False) -> Feed:
        return cls(spark, RawTables.load(spark, root), seasons, persist)

    def _keep(self, df: DataFrame, reliable: bool = False) -> DataFrame:
        """Persist a shared frame; checkpoint a small, reused one when a folder is set."""
        if not self.persist:
            return df
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._kept.append(kept)
        if reliable and checkpoint_dir(self.spark):
            # Persisted first, so the checkpoint writes what one evaluation
            # computed instead of evaluating the frame a second time.
            return kept.checkpoint(eager=True)
        return kept

    def release(self) -> None:
        """Unpersist every frame this feed persisted."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    # Inputs -----------------------------------------------------------------

    @cached_property
    def seasons(self) -> DataFrame:
        return scans.requested_seasons(self.spark, self.tables.player_box, self.tables.team_box,
                                       self.season_list)

    @cached_property
    def player_scan(self) -> DataFrame:
        return scans.player_box_scan(self.tables.player_box, self.season_list)

    @cached_property
    def team_scan(self) -> DataFrame:
        return scans.team_box_scan(self.tables.team_box, self.season_list)

    @cached_property
    def schedule_scan(self) -> DataFrame:
        return scans.schedule_scan(self.spark, self.tables.schedules, self.season_list)

    @cached_property
    def core_scan(self) -> DataFrame:
        return scans.player_core_scan(self.spark, self.tables.player_core, self.season_list)

    @cached_property
    def schedule_usable(self) -> bool:
        return scans.schedule_key(self.tables.schedules) is not None

    def source_audit(self, listing: DataFrame, min_bytes: int | None = None) -> DataFrame:
        kwargs = {} if min_bytes is None else {"min_bytes": min_bytes}
        return source_audit(self.spark, listing, self.seasons, **kwargs)

    # Cleaning ---------------------------------------------------------------

    @cached_property
    def non_counting_games(self) -> DataFrame:
        return cleaning.non_counting_games(self.spark, self.tables.schedules, self.season_list)

    @cached_property
    def clean_player(self) -> DataFrame:
        # Never persisted: it is by far the largest frame. What outputs share of it is in ``line_totals``.
        return cleaning.clean_player_box(
            self.spark, self.tables.player_box, self._usable_schedule, self.season_list)

    @cached_property
    def clean_team(self) -> DataFrame:
        return self._keep(cleaning.clean_team_box(
            self.spark, self.tables.team_box, self._usable_schedule, self.season_list))

    @property
    def _usable_schedule(self) -> DataFrame | None:
        return self.tables.schedules if self.schedule_usable else None

    @cached_property
    def player_drops(self) -> DataFrame:
        if self.persist:
            return cleaning.tallied_player_drops(self.line_tally)
        return cleaning.player_drop_counts(self.spark, self.tables.player_box,
                                           self._usable_schedule, self.season_list)

    @cached_property
    def team_drops(self) -> DataFrame:
        return cleaning.team_drop_counts(self.spark, self.tables.team_box,
                                         self._usable_schedule, self.season_list)

    @cached_property
    def drop_counts(self) -> DataFrame:
        return self.player_drops.unionByName(self.team_drops)

    @cached_property
    def turnover_repairs(self) -> DataFrame:
        return cleaning.turnover_repairs(self.clean_team)

    @cached_property
    def rookies(self) -> DataFrame:
        return cleaning.rookie_athletes(self.core_scan)

    @cached_property
    def schedule_entries(self) -> DataFrame:
        return gaps.schedule_entries(self.spark, self._of_seasons(self.tables.schedules))

    @cached_property
    def feed_gaps(self) -> DataFrame:
        return gaps.feed_gaps(self.schedule_entries, self._of_seasons(self.tables.team_box),
                              self._of_seasons(self.tables.player_box))

    def _of_seasons(self, raw: DataFrame | None) -> DataFrame | None:
        return None if raw is None else scans.season_filter(raw, self.season_list)

    # Validation -------------------------------------------------------------

    @cached_property
    def player_violations(self) -> DataFrame:
        suspects = cleaning.clean_player_box(
            self.spark, self.tables.player_box, self._usable_schedule, self.season_list,
            only=any_broken(validation.player_rules()))
        return self._keep(validation.player_row_violations(suspects))

    @cached_property
    def team_violations(self) -> DataFrame:
        return validation.team_row_violations(self.clean_team)

    @cached_property
    def first_failures(self) -> DataFrame:
        return validation.validation_first_failures(self.player_violations, self.team_violations)

    @cached_property
    def validation_report(self) -> DataFrame:
        return validation.validation_report(self.seasons, self.line_totals, self.clean_team,
                                            self.player_violations, self.team_violations)

    def schema_check(self) -> DataFrame:
        return validation.schema_check(
            self.spark, {"player_box": self.tables.player_box, "team_box": self.tables.team_box})

    # Stints -----------------------------------------------------------------

    @cached_property
    def sequenced(self) -> DataFrame:
        return stints.stint_boundaries(self.clean_player)

    @cached_property
    def stint_boundaries(self) -> DataFrame:
        return stints.stint_boundary_rows(self.sequenced)

    @cached_property
    def line_tally(self) -> DataFrame:
        """Totals of all raw player lines, dropped ones too, so that one pass serves stints and drop counts."""
        return self._keep(stints.line_tally(cleaning.marked_player_lines(
            self.spark, self.tables.player_box, self._usable_schedule, self.season_list)))

    @cached_property
    def line_totals(self) -> DataFrame:
        if self.persist:
            return self._keep(stints.clean_line_totals(self.line_tally))
        return stints.line_totals(self.clean_player)

    @cached_property
    def stint_totals(self) -> DataFrame:
        return stints.stint_totals(self.line_totals)

    @cached_property
    def stints(self) -> DataFrame:
        return self._keep(stints.player_stints(self.stint_totals, self.rookies), reliable=True)

    @cached_property
    def games_with_stint(self) -> DataFrame:
        return stints.player_games_with_stint(self.clean_player)

    @cached_property
    def multi_stint_players(self) -> DataFrame:
        return stints.multi_stint_players(self.line_totals, self.stints)

    @cached_property
    def acquisition_counts(self) -> DataFrame:
        return stints.acquisition_counts(self.stints)

    @cached_property
    def games_played(self) -> DataFrame:
        return stints.player_games_played(self.clean_player)

    # Team ratings -----------------------------------------------------------

    @cached_property
    def paired(self) -> DataFrame:
        return self._keep(ratings.paired_team_rows(self.clean_team))

    @cached_property
    def game_possessions(self) -> DataFrame:
        return ratings.game_possessions(self.paired)

    @cached_property
    def possessions_faced(self) -> DataFrame:
        return ratings.possessions_faced(self.paired)

    @cached_property
    def team_ratings(self) -> DataFrame:
        return self._keep(ratings.team_ratings(self.paired), reliable=True)

    @cached_property
    def adjusted_team_ratings(self) -> DataFrame:
        return strength.adjusted_team_ratings(self.paired)

    @cached_property
    def team_rating_history(self) -> DataFrame:
        return strength.team_rating_history(self.paired)

    @cached_property
    def game_forecasts(self) -> DataFrame:
        return forecasts.game_forecasts(self.clean_team)

    def playoff_odds(self, as_of: Column | None = None, places: int = 16) -> DataFrame:
        return forecasts.playoff_odds(self.clean_team, self.schedule_entries, self.non_counting_games, as_of, places)

    @cached_property
    def team_box_totals(self) -> DataFrame:
        return ratings.team_box_totals(self.clean_team)

    @cached_property
    def team_minutes(self) -> DataFrame:
        return ratings.team_minutes(self.clean_player)

    @cached_property
    def opponent_totals(self) -> DataFrame:
        return ratings.opponent_totals(self.paired)

    @cached_property
    def team_context(self) -> DataFrame:
        minutes = ratings.team_minutes(self.line_totals.withColumnRenamed("mp", "minutes"))
        return self._keep(ratings.team_context(self.team_box_totals, minutes,
                                               self.opponent_totals, self.team_ratings),
                          reliable=True)

    @cached_property
    def league_ratings(self) -> DataFrame:
        return ratings.league_ratings(self.team_ratings)

    # Player ratings ---------------------------------------------------------

    @cached_property
    def player_totals(self) -> DataFrame:
        return ratings.player_totals(self.clean_player, ["season", "athlete_id", "team_id"])

    @cached_property
    def rated_players(self) -> DataFrame:
        return ratings.rated_players(self.player_totals, self.team_context)

    @cached_property
    def player_ratings(self) -> DataFrame:
        return ratings.player_ratings(self.rated_players)

    @cached_property
    def rated_stints(self) -> DataFrame:
        keys = ["season", "athlete_id", "team_id", "stint_id"]
        totals = self.stint_totals.drop("stint_sequence", "start_date", "end_date").dropna(subset=keys)
        return ratings.rated_players(totals, self.team_context)

    @cached_property
    def stint_ratings(self) -> DataFrame:
        return self._keep(ratings.stint_ratings(self.rated_stints), reliable=True)

    @cached_property
    def shrunk_stint_ratings(self) -> DataFrame:
        halves = ratings.player_totals(reliability.stint_halves(self.sequenced), [
            "season", "athlete_id", "team_id", "stint_id", "half"])
        constants = reliability.stabilization(ratings.rated_players(halves, self.team_context))
        return self._keep(reliability.shrunk_ratings(self.stint_ratings, constants, self.league_ratings))

    @cached_property
    def player_impact(self) -> DataFrame:
        return impact.player_impact(self.paired, self.clean_player)

    def similar_seasons(self, k: int = 5) -> DataFrame:
        return similarity.similar_seasons(self._keep(similarity.season_profiles(self.clean_player), reliable=True), k)

    @cached_property
    def offense_detail(self) -> DataFrame:
        return ratings.player_offense_detail(self.rated_players)

    @cached_property
    def defense_detail(self) -> DataFrame:
        return ratings.player_defense_detail(self.rated_players)

    @cached_property
    def stint_possessions(self) -> DataFrame:
        return ratings.stint_possessions(self.stints, self.stint_ratings)

    @cached_property
    def points_reconciliation(self) -> DataFrame:
        return ratings.points_reconciliation(self.team_ratings, self.stint_ratings)

    # Notes and quality ------------------------------------------------------

    @cached_property
    def notes(self) -> DataFrame:
        return self._keep(notes.intervention_notes(
            self.seasons, self.player_drops, self.non_counting_games, self.schedule_usable,
            self.turnover_repairs, self.line_totals, self.clean_team, self.stints,
            self.rookies, self.team_ratings, self.stint_ratings,
        ), reliable=True)

    @cached_property
    def worst_reconciliation(self) -> DataFrame:
        return quality.worst_reconciliation(self.points_reconciliation).drop("teams")

    @cached_property
    def flags_detailed(self) -> DataFrame:
        return self._keep(quality.qa_flags_detailed(
            self.seasons, self.clean_team, self.team_ratings, self.stint_ratings,
            self.league_ratings, self.points_reconciliation, self.notes,
        ), reliable=True)

    @cached_property
    def qa_flags(self) -> DataFrame:
        return quality.qa_flags(self.flags_detailed)

    @cached_property
    def qa_verdict(self) -> DataFrame:
        return quality.qa_verdict(self.seasons, self.flags_detailed)

    # Publication ------------------------------------------------------------

    @cached_property
    def publish_teams(self) -> DataFrame:
        return publish.publish_teams(self.team_ratings)

    @cached_property
    def publish_players(self) -> DataFrame:
        return publish.publish_players(self.stint_ratings)

    @cached_property
    def publish_stints(self) -> DataFrame:
        return publish.publish_stints(self.stints, self.stint_possessions)

    def snapshot_assemble(self, as_of_date: str, provider: str) -> DataFrame:
        return publish.snapshot_assemble(
            self.seasons, as_of_date, provider, self.publish_teams, self.publish_players,
            self.publish_stints, self.qa_verdict, self.flags_detailed, self.notes,
        )

    def snapshot_json(self, as_of_date: str, provider: str) -> DataFrame:
        return publish.snapshot_json(self.snapshot_assemble(as_of_date, provider))


def season_counts(feed: Feed) -> DataFrame:
    """Per requested season: rated teams, rated stints and stints."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("season").agg(F.count(F.lit(1)).cast("long").alias(name))

    out = feed.seasons
    for df, name in ((feed.team_ratings, "teams"), (feed.stint_ratings, "players"),
                     (feed.stints, "stints")):
        out = out.join(count(df, name), "season", "left").withColumn(
            name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
    return out
