"""Opponent-adjusted ratings against hand-solved equations, and rating history against the season's ratings."""

from __future__ import annotations

import pytest

from builders import day, tables, team_row
from courtline.operators.strength import adjusted_team_ratings, team_rating_history
from courtline.plans.feed import Feed

PAIRED = ("season long, game_id long, game_date date, team_id long, opponent_team_id long, "
          "team_score long, opp_team_score long, opponent_team_score long, poss double")


def _game(season, game_id, n, a, b, own, other, poss=100.0):
    return [(season, game_id, day(n), a, b, own, other, other, poss), (season, game_id, day(n), b, a, other, own, own, poss)]


def test_adjusted_ratings_solve_each_seasons_equations(spark):
    rows = [
        # Two teams that only meet each other, where repeated substitution would swing for ever.
        *_game(2024, 1, 0, 1, 2, 110, 100), *_game(2024, 2, 1, 2, 1, 100, 110),
        # A chain of three, and a pair that no game links to it.
        *_game(2025, 3, 0, 1, 2, 110, 100), *_game(2025, 4, 1, 2, 3, 120, 100), *_game(2025, 5, 1, 8, 9, 104, 100, 50.0),
        # Games that cannot be rated.
        *_game(2025, 6, 2, 1, 3, 90, 100, 0.0), *_game(2025, 7, 2, 1, 3, None, 100), *_game(2023, 8, 2, 1, 3, None, None),
    ]
    found = {(r.season, r.team_id): r[2:] for r in adjusted_team_ratings(spark.createDataFrame(rows, PAIRED)).collect()}
    expected = {
        (2024, 1): (2, 10, -5, 5), (2024, 2): (2, -10, 5, -5),
        (2025, 1): (1, 10, 10 / 3, 40 / 3), (2025, 2): (2, 5, -5 / 3, 10 / 3), (2025, 3): (1, -20, 10 / 3, -50 / 3),
        (2025, 8): (1, 8, -4, 4), (2025, 9): (1, -8, 4, -4),
    }
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key] == pytest.approx(row, abs=1e-9), key


def test_a_line_whose_opponent_met_another_team_does_no_harm(spark):
    rows = [*_game(2025, 1, 0, 1, 2, 110, 100), _game(2025, 2, 0, 3, 4, 110, 100)[0]]
    found = adjusted_team_ratings(spark.createDataFrame(rows, PAIRED)).orderBy("team_id").collect()
    assert [(r.team_id, r.games) for r in found] == [(1, 1), (2, 1), (3, 1)]
    assert [r.adjusted for r in found[:2]] == pytest.approx([5, -5])


def test_history_follows_each_day_and_ends_at_the_seasons_ratings(spark, data_dir):
    feed = Feed.load(spark, f"{data_dir}/sf0.001")
    last = {}
    for row in feed.team_rating_history.orderBy("game_date").collect():
        before = last.get((row.season, row.team_id))
        assert row.net_change == (None if before is None else pytest.approx(row.net_rtg - before.net_rtg))
        last[row.season, row.team_id] = row
    season = {(r.season, r.team_id): r for r in feed.team_ratings.collect()}
    assert last.keys() == season.keys()
    for key, row in last.items():
        for name in ("gp", "off_rtg", "def_rtg", "net_rtg", "pace"):
            assert row[name] == pytest.approx(season[key][name]), (key, name)


def test_history_counts_a_game_once_and_never_looks_ahead(spark):
    rows = [
        (2025, 1, day(0), 1, 2, 100, 90, 90, 100.0), (2025, 1, day(1), 1, 2, 50, 90, 90, 100.0),
        (2025, 2, day(3), 1, 2, None, 90, 90, 50.0), (2025, 3, day(3), 1, 2, 75, 60, 60, 50.0),
    ]
    frame = spark.createDataFrame(rows, PAIRED)
    found = [tuple(r) for r in team_rating_history(frame).orderBy("game_date").collect()]
    assert [r[3] for r in found] == [1, 1, 3]
    assert [r[4] for r in found] == pytest.approx([100, 75, 75]) and [r[5] for r in found] == pytest.approx([90, 90, 110])
    assert found[0][8] is None and [r[8] for r in found[1:]] == pytest.approx([-25, -20])
    assert [tuple(r) for r in team_rating_history(frame.where(f"game_date < '{day(3)}'")).orderBy("game_date").collect()] == found[:2]


def test_no_games_have_no_ratings(spark):
    feed = Feed(spark, tables(spark, teams=[team_row(1, 1, 2)]))
    assert feed.adjusted_team_ratings.count() == feed.team_rating_history.count() == 0
