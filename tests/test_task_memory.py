"""What one task has to hold: only the columns a query uses, sorted once, and one share of an aggregation."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from builders import TEAM_SCHEMA, frame, player_row, tables, team_row
from courtline.plans.feed import Feed
from courtline.streaming.standings import write_totals


@pytest.fixture()
def feed(spark) -> Feed:
    raw = tables(spark, players=[player_row(1, 10, 1), player_row(2, 10, 2, n=1)], teams=[team_row(1, 1, 2)], schedule=[], core=[])
    return Feed(spark, raw)


def _plan(df: DataFrame) -> str:
    spark, shown = df.sparkSession, StringIO()
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        with redirect_stdout(shown):
            df.explain()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    return shown.getvalue()


def _after_shuffle(df: DataFrame) -> str:
    """The part of the plan that works on the shuffled player lines."""
    above, shuffle, _ = _plan(df).partition("REPARTITION_BY_COL")
    assert shuffle
    return above


def test_player_totals_group_each_line_once(feed):
    plan = _after_shuffle(feed.player_totals)
    assert "SortAggregate" not in plan and " HashAggregate" not in plan
    assert "opponent_team_score" not in plan


def test_games_with_stint_are_sorted_once_for_repeats_and_stints(feed):
    plan = _after_shuffle(feed.games_with_stint)
    assert plan.count("Sort [") == 1
    assert "athlete_display_name" not in plan and "HashAggregate" not in plan


def test_team_minutes_shuffle_no_names(feed):
    assert "athlete_display_name" not in _after_shuffle(feed.team_minutes)


def test_clean_lines_are_compared_by_hash(feed):
    assert "HashAggregate" not in _after_shuffle(feed.clean_player)


def test_stints_and_their_totals_come_from_one_pass(feed):
    plan = _after_shuffle(feed.stints)
    assert "points" not in plan and " HashAggregate" not in plan


def test_player_lines_are_added_up_once_and_never_cached(spark):
    rows = [player_row(1, 10, 1), player_row(1, 10, 1), player_row(2, 10, 1, n=1),
            player_row(3, 10, 2, n=2, minutes=None), player_row(3, 11, 3, minutes=None)]
    feed = Feed(spark, tables(spark, players=rows, schedule=[], core=[]), persist=True)
    try:
        totals = sorted((r.athlete_id, r.team_id, r.stint_sequence or 0, r.gp, r.lines) for r in feed.line_totals.collect())
        assert totals == [(10, 1, 1, 2, 2), (10, 2, 0, 1, 1), (11, 3, 0, 1, 1)]
        assert [(r.stint_id, r.gp) for r in feed.stint_totals.collect()] == [("10-1-1", 2)]
        assert not feed.clean_player.is_cached and feed.line_totals.is_cached
    finally:
        feed.release()


def test_one_pass_over_player_lines_gives_stints_and_drop_counts(spark):
    rows = [
        player_row(1, 10, 1), player_row(1, 10, 1), player_row(2, 10, 2, n=1), player_row(2, 10, 2, n=1, points=12.0),
        player_row(3, 10, 1, n=2), player_row(4, 10, 1, n=3, season_type=1), player_row(4, 10, 1, n=3, season_type=1),
        player_row(5, 10, 700001, n=4), player_row(6, None, 1, n=5), player_row(6, None, 1, n=5), player_row(7, None, 1, n=6),
        player_row(9, 10, 3, n=7), player_row(10, 10, 1, n=8, minutes=None),
    ]
    schedule = [dict(id=9, season=2026, season_type=2, type_id=4, notes_headline=None)]
    raw = tables(spark, players=rows, schedule=schedule, core=[])
    kept, plain = Feed(spark, raw, persist=True), Feed(spark, raw)
    try:
        drops = {r.reason: r.rows for r in kept.player_drops.collect()}
        assert drops == {"repeated": 3, "non_regular_season": 1, "exhibition_team": 1, "null_athlete_id": 2, "non_counting_game": 1}
        assert drops == {r.reason: r.rows for r in plain.player_drops.collect()}
        totals = [sorted(map(tuple, feed.line_totals.collect()), key=str) for feed in (kept, plain)]
        assert totals[0] == totals[1] and len(totals[0]) == 4
        assert "InMemoryTableScan" in _plan(kept.player_drops)
    finally:
        kept.release()


def test_only_lines_that_break_a_rule_are_shuffled_to_list_them(feed):
    _, _, below = _plan(feed.player_violations).partition("REPARTITION_BY_COL")
    assert any("Filter" in line and "free_throws_attempted" in line for line in below.splitlines())


def test_small_cached_frames_are_read_by_few_tasks(spark):
    teams = [team_row(1, 1, 2), team_row(1, 2, 1)]
    feed = Feed(spark, tables(spark, players=[], teams=teams, schedule=[], core=[]), persist=True)
    try:
        assert feed.clean_team.count() == 2
        assert feed.clean_team.rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        feed.release()


def test_only_whole_repeats_count_once(spark):
    line = player_row(1, 10, 1, steals=2.0, blocks=None)
    rows = [
        line, dict(line), dict(line, turnovers=float("nan")), dict(line, turnovers=None),
        dict(line, steals=None, blocks=2.0), dict(line, fouls=0.0), dict(line, fouls=-0.0),
    ]
    clean = Feed(spark, tables(spark, players=rows, schedule=[])).clean_player.collect()
    assert sorted(((r.steals, r.blocks, r.turnovers, r.fouls) for r in clean), key=str) == sorted(
        [(2.0, None, 1.0, 2.0), (2.0, None, None, 2.0), (None, 2.0, 1.0, 2.0), (2.0, None, 1.0, 0.0)], key=str)


def test_gaps_compare_lines_without_writing_them_as_text(feed):
    assert "sha2(" not in _plan(feed.feed_gaps)


def test_standings_are_added_up_by_many_tasks_and_written_by_one(spark, out_dir):
    context = spark.sparkContext
    lines = frame(spark, [team_row(1, 1, 2), team_row(1, 2, 1)], TEAM_SCHEMA)
    # Streams run without adaptive execution.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    context.setJobGroup("standings", "totals of one batch")
    try:
        write_totals(lines, 0, out_dir)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("standings") for s in tracker.getJobInfo(job).stageIds}
    tasks = [tracker.getStageInfo(s).numTasks for s in sorted(stages)]
    assert tasks[-1] == 1 and tasks[-2] == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.read.parquet(f"{out_dir}/standings").count() == 2
