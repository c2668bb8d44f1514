"""Row rules, quality verdicts, the landing audit and the gated sinks."""

from __future__ import annotations

import datetime as dt
import json
import os

from builders import player_row, tables, team_row
from courtline.operators import quality
from courtline.plans.feed import Feed
from courtline.sources.audit import source_audit


def test_each_player_rule_fires_and_null_stats_pass(spark):
    rows = [
        player_row(1, 10, 1, minutes=74.0),
        player_row(2, 10, 1, n=1, field_goals_made=10.0, field_goals_attempted=9.0),
        player_row(3, 10, 1, n=2, three_point_field_goals_made=5.0, field_goals_made=4.0,
                   three_point_field_goals_attempted=6.0, field_goals_attempted=9.0),
        player_row(4, 10, 1, n=3, steals=-1.0),
        player_row(5, 10, 1, n=4, minutes=73.0, assists=None),
        player_row(6, 10, 1, n=5, free_throws_made=None),
    ]
    rows[5]["home_away"] = "Home"
    bad = {r.game_id: r.violations for r in Feed(spark, tables(spark, players=rows)).player_violations.collect()}
    assert bad[1] == ["minutes_out_of_range"]
    assert bad[2] == ["fg_made_gt_attempted"]
    assert bad[3] == ["three_made_gt_fg_made"]
    assert bad[4] == ["negative_steals"]
    assert 5 not in bad
    assert bad[6] == ["home_away_invalid"]


def test_team_rules_allow_negative_team_turnovers(spark):
    teams = [team_row(1, 1, 2, turnovers=14.0, team_turnovers=-2.0, total_turnovers=12.0),
             team_row(1, 2, 1, total_turnovers=20.0),
             team_row(2, 3, 4, field_goals_made=None)]
    feed = Feed(spark, tables(spark, teams=teams))
    bad = {(r.game_id, r.team_id): r.violations for r in feed.team_violations.collect()}
    assert (1, 1) not in bad
    assert bad[(1, 2)] == ["turnover_identity"]
    assert bad[(2, 3)] == ["null_field_goals_made"]
    report = feed.validation_report.collect()[0]
    assert not report.passed and report.bad_team_rows == 2 and report.rows_validated == 3
    assert [f.team_id for f in report.first_failures] == [2, 3]


def test_verdict_three_warnings_pass_four_fail(spark):
    flags = spark.createDataFrame(
        [(1, "warn")] * 3 + [(2, "warn")] * 4 + [(3, "error")], "season long, severity string")
    seasons = spark.createDataFrame([(s,) for s in (1, 2, 3, 4)], "season long")
    v = {r.season: r for r in quality.qa_verdict(seasons, flags).collect()}
    assert (v[1].confidence, v[1].passed) == (0.55, True)
    assert (v[2].confidence, v[2].passed) == (0.4, False)
    assert (v[3].confidence, v[3].passed) == (0.65, False)
    assert (v[4].confidence, v[4].passed, v[4].errors) == (1.0, True, 0)


def test_empty_season_still_raises_population_flags(spark):
    feed = Feed(spark, tables(spark, players=[player_row(1, 10, 1)], teams=[team_row(1, 1, 2)]),
                seasons=[2026, 2019])
    flags = {(r.season, r.check) for r in feed.qa_flags.collect()}
    assert (2019, "team_count") in flags and (2019, "player_count") in flags
    assert (2019, "team_game_row_count") in flags


def test_audit_size_floor_and_exact_names(spark):
    t = dt.datetime(2026, 1, 1)
    listing = spark.createDataFrame([
        ("landing/player_box/player_box_2026.parquet", t, 9_999),
        ("landing/team_box/team_box_2026.parquet", t, 10_000),
        ("landing/schedule/Schedule_2026.parquet", t, 50_000),
        ("landing/schedule/schedule_2026.parquet.part", t, 50_000),
        ("landing/player_core/player_core_2026.parquet", t, 20_000),
    ], "path string, modification_time timestamp, length long")
    seasons = spark.createDataFrame([(2026,)], "season long")
    status = {r.kind: r.status for r in source_audit(spark, listing, seasons).collect()}
    assert status == {"player_box": "too_small", "team_box": "ok", "schedule": "missing",
                      "player_core": "ok"}


def _docs(spark, text):
    return spark.createDataFrame(
        [(2026, "2026-08-16", text), (2025, "2026-08-16", '{"meta": {}}\n')],
        "season long, as_of_date string, document string")
