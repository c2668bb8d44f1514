"""Stabilisation, shrinkage and outliers of stint ratings, worked by hand on small rows."""

from __future__ import annotations

import math

import pytest

from builders import day
from courtline.operators import reliability

HALVES = ("season long, athlete_id long, team_id long, stint_id string, half int, mp double, poss double, "
          "off_rtg double, def_rtg double")


def test_games_are_dealt_to_the_halves_in_turn(spark):
    rows = [(2025, 1, "a", day(n), game) for n, game in ((3, 9), (1, 5), (1, 4), (3, 9), (8, 2))]
    frame = spark.createDataFrame(rows, "season long, athlete_id long, stint_id string, game_date date, game_id long")
    assert sorted({(r.game_id, r.half) for r in reliability.stint_halves(frame).collect()}) == [(2, 1), (4, 0), (5, 1), (9, 0)]


def test_constants_come_from_how_well_halves_agree(spark):
    stints = {"a": ((110, 110), (110, 90)), "b": ((90, 90), (90, 110)), "c": ((100, 104), (100, 100))}
    rows = [(2025, i, 1, stint, half, 30.0, 20.0, float(off[half]), float(defence[half]))
            for i, (stint, (off, defence)) in enumerate(stints.items()) for half in (0, 1)]
    # Stints without a second half, without minutes or without possessions tell nothing.
    rows += [(2025, 7, 1, "d", 0, 30.0, 20.0, 500.0, 1.0), (2025, 8, 1, "e", 0, 30.0, 9.0, 500.0, 1.0),
             (2025, 8, 1, "e", 1, 30.0, 0.0, 1.0, 1.0), (2024, 8, 1, "e", 1, 30.0, 5.0, 1.0, 1.0)]
    (found,) = reliability.stabilization(spark.createDataFrame(rows, HALVES)).collect()
    # h is 10 for each: noise 160 / 3, signal (10 * 26/3 + 10 * 34/3) / 3; the defensive halves disagree.
    assert found.season == 2025 and found.k_off == pytest.approx(0.8) and found.k_def is None


def test_ratings_move_towards_the_league_by_their_possessions(spark):
    stints = spark.createDataFrame(
        [(2025, "a", 1, 1, 0.8, 120.0, 90.0), (2025, "b", 2, 1, 0.0, 0.0, 90.0), (2025, "c", 3, 1, None, None, None),
         (2024, "a", 1, 1, 50.0, 120.0, 90.0)],
        "season long, stint_id string, athlete_id long, team_id long, poss double, off_rtg double, def_rtg double")
    constants = spark.createDataFrame([(2025, 0.8, None)], "season long, k_off double, k_def double")
    league = spark.createDataFrame(
        [(2025, 100.0, 105.0), (2024, 101.0, 102.0)], "season long, league_off_rtg double, league_def_rtg double")
    found = {(r.season, r.stint_id): r[-2:] for r in reliability.shrunk_ratings(stints, constants, league).collect()}
    assert found == {(2025, "a"): (110, 105), (2025, "b"): (100, 105), (2025, "c"): (None, None), (2024, "a"): (101, 102)}


def test_outliers_have_exact_medians_and_distances(spark):
    square = {"a": (101, 100), "b": (99, 100), "c": (100, 101), "d": (100, 99)}
    line = {"a": (100, 90), "b": (102, 90), "c": (104, 90), "d": (110, 90), "e": (None, 90)}
    rows = [(season, stint, 1, 1, *(None if v is None else float(v) for v in pair))
            for season, season_rows in ((2024, square), (2025, line)) for stint, pair in season_rows.items()]
    rows.append((2026, "x", 1, 1, 100.0, 100.0))
    shrunk = spark.createDataFrame(
        rows, "season long, stint_id string, athlete_id long, team_id long, shrunk_off_rtg double, shrunk_def_rtg double")
    found = {(r.season, r.stint_id): (r.off_z, r.def_z, r.distance, r["rank"]) for r in reliability.rating_outliers(shrunk).collect()}
    far = pytest.approx(math.sqrt(1.5))
    assert found[2024, "a"] == (2, 0, far, 1) and found[2024, "d"] == (0, -2, far, 4)
    assert [found[2025, s] for s in "abcd"] == [(-1.5, None, None, 1), (-0.5, None, None, 2), (0.5, None, None, 3), (3.5, None, None, 4)]
    assert (2025, "e") not in found and found[2026, "x"] == (None, None, None, 1)
