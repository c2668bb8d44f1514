"""Missing deliveries on hand-built games, drop counts in one pass, and the snapshot's one shape."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql.types import VariantVal

from builders import player_row, tables, team_row
from courtline.operators.gaps import feed_gaps, schedule_entries
from courtline.plans.feed import Feed

SCHEDULE = ("season long, id long, season_type long, updated_at timestamp, status string, home_team_id long, "
            "away_team_id long, home_score long, away_score long")


def _entry(game, home, away, scores=(100, 98), status="STATUS_FINAL", hour=1):
    return (2026, game, 2, dt.datetime(2026, 1, 1, hour), status, home, away, *scores)


def test_each_gap_is_named(spark):
    schedule = spark.createDataFrame([
        _entry(1, 1, 2), _entry(1, 1, 2, (1, 1), "STATUS_SCHEDULED", hour=0),  # complete; the older row is superseded
        _entry(2, 3, 4),                                                       # never delivered
        _entry(3, 1, 2, (None, None), "STATUS_POSTPONED"),                     # played all the same
        _entry(4, 5, 6, (90, 98)),
        _entry(5, 7, 8, status=None), _entry(6, 9, None, status="STATUS_SCHEDULED"),  # nothing is expected yet
    ], SCHEDULE)
    teams = [team_row(1, 1, 2), team_row(1, 2, 1, score=98), team_row(3, 1, 2), team_row(4, 5, 6), team_row(9, 5, 6, season_type=3)]
    players = [
        player_row(1, 10, 1, points=60.0), player_row(1, 11, 1, points=40.0), player_row(1, 11, 1, points=40.0),  # repeated
        player_row(1, 12, 2, points=98.0), player_row(3, 10, 1, points=99.0),
        player_row(4, 13, 5, minutes=None), player_row(4, 14, 6, points=98.0),
    ]
    raw = tables(spark, players=players, teams=teams)
    gaps = feed_gaps(schedule_entries(spark, schedule), raw.team_box, raw.player_box).collect()
    assert {(r.game_id, r.team_id): (r.schedule_score, r.team_score, r.player_points, r.problems) for r in gaps} == {
        (2, 3): (100, None, None, ["no_player_lines", "no_team_line"]),
        (2, 4): (98, None, None, ["no_player_lines", "no_team_line"]),
        (3, 1): (None, 100, 99.0, ["not_final", "points_differ"]),
        (4, 5): (90, 100, None, ["no_player_lines", "score_differs"]),
        (4, 6): (98, None, 98.0, ["no_team_line"]),
        (9, 5): (None, 100, None, ["no_player_lines", "no_schedule"]),
    }
    without = feed_gaps(schedule_entries(spark, None), raw.team_box, raw.player_box).collect()
    assert without and all("no_schedule" in r.problems for r in without)


def test_drops_are_counted_in_one_read_of_the_raw_table(spark, data_dir):
    plan = Feed.load(spark, f"{data_dir}/sf0.001").player_drops._jdf.queryExecution().executedPlan().toString()
    assert plan.count("player_box.parquet") == 1


def test_repeats_count_wherever_they_are_dropped(spark):
    late = player_row(1, 10, 1, season_type=3)
    rows = [player_row(1, 10, 1), player_row(1, 10, 1), late, late, late, player_row(2, None, 1), player_row(2, 10, 900)]
    found = Feed(spark, tables(spark, players=rows)).player_drops.collect()
    assert {r.reason: r.rows for r in found} == {
        "repeated": 3, "non_regular_season": 1, "null_athlete_id": 1, "exhibition_team": 1}


def _plain(value):
    if isinstance(value, VariantVal):
        value = value.toPython()
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return {key: _plain(part) for key, part in value.items()}
    if isinstance(value, list):
        return [_plain(part) for part in value]
    return float(value) if isinstance(value, Decimal) else value


def test_parsed_snapshot_equals_the_assembled_document(spark, data_dir):
    feed = Feed.load(spark, f"{data_dir}/sf0.001", persist=True)
    try:
        assembled = {r.season: _plain(r.document) for r in feed.snapshot_assemble("2026-01-01", "test").collect()}
        printed = {r.season: json.loads(r.document) for r in feed.snapshot_json("2026-01-01", "test").collect()}
    finally:
        feed.release()
    assert printed == assembled
    flags = {flag["check"]: set(flag) for doc in printed.values() for flag in doc["meta"]["qa"]["flags"]}
    assert flags["team_player_points_reconcile"] == {
        "check", "severity", "detail", "teams", "worst_team_id", "worst_absolute_points", "worst_fraction"}
