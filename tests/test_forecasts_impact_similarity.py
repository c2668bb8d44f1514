"""Forecasts, season odds, player impact and similar seasons against exact answers on small rows."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import day
from courtline.operators.forecasts import game_forecasts, playoff_odds
from courtline.operators.gaps import schedule_entries
from courtline.operators.impact import player_impact
from courtline.operators.similarity import PROFILE, similar_seasons
from courtline.plans.feed import Feed
from courtline.sources.scans import RawTables


@pytest.fixture(scope="module")
def league_games(spark, data_dir):
    clean = Feed(spark, RawTables.load(spark, f"{data_dir}/sf0.001", "league_")).clean_team.persist()
    yield clean
    clean.unpersist()


def _forecasts(clean):
    return {tuple(r)[:5]: (r.home_win_probability, r.home_win) for r in game_forecasts(clean).collect()}


def test_forecasts_beat_even_chances_and_never_look_ahead(league_games):
    found = _forecasts(league_games)
    last = max(key[0] for key in found)
    errors = [(chance - won) ** 2 for key, (chance, won) in found.items() if key[0] == last]
    assert np.mean(errors) < 0.247 and all(0 < chance < 1 for chance, _ in found.values())
    middle = sorted(key[1] for key in found)[len(found) // 2]
    # The day itself stays, with other results; later days go.
    other = F.when(F.col("game_date") == middle, F.col("opponent_team_score") + 50).otherwise(F.col("team_score"))
    early = _forecasts(league_games.where(F.col("game_date") <= middle).withColumn("team_score", other))
    assert early.keys() == {key for key in found if key[1] <= middle}
    for key, (chance, _) in early.items():
        assert chance == pytest.approx(found[key][0], abs=1e-9)


def test_odds_equal_those_of_all_outcomes(spark):
    lines = [  # season, game, day, team, own score, other score
        (2026, 1, day(0), 1, 100, 90), (2026, 1, day(0), 2, 90, 100), (2026, 2, day(1), 1, 100, 90), (2026, 2, day(1), 3, 90, 100),
        (2026, 8, day(200), 3, 100, 90),  # after the date
    ]
    clean = spark.createDataFrame(
        lines, "season long, game_id long, game_date date, team_id long, team_score long, opponent_team_score long")
    open_games = [(3, 2, 3), (4, 3, 2), (5, 1, 2), (8, 3, 1)]
    rows = [(2026, game, 2, home, away) for game, home, away in [*open_games, (1, 1, 2), (6, 2, 2), (7, 1, 40), (9, 1, 3)]]
    rows += [(2026, 10, 3, 1, 2), (2025, 11, 2, 4, 5)]
    schedule = spark.createDataFrame(rows, "season long, id long, season_type long, home_team_id long, away_team_id long")
    excluded = spark.createDataFrame([(2026, 9)], "season long, game_id long")
    found = {(r.season, r.team_id): r for r in playoff_odds(clean, schedule_entries(spark, schedule), excluded, places=1).collect()}

    wins, share = {1: 2, 2: 0, 3: 0}, {1: 3 / 4, 2: 1 / 3, 3: 1 / 3}
    odds, expected = dict.fromkeys(wins, 0.0), dict.fromkeys(wins, 0.0)
    for outcome in product((True, False), repeat=len(open_games)):
        chance, final = 1.0, dict(wins)
        for won, (_, home, away) in zip(outcome, open_games):
            a, b = share[home], share[away]
            home_chance = a * (1 - b) / (a * (1 - b) + b * (1 - a))
            chance *= home_chance if won else 1 - home_chance
            final[home if won else away] += 1
        best = [team for team in final if final[team] == max(final.values())]
        for team in final:
            expected[team] += chance * final[team]
            odds[team] += chance * (team in best) / len(best)
    assert found.keys() == {(2026, 1), (2026, 2), (2026, 3), (2025, 4), (2025, 5)}
    for team in wins:
        row = found[2026, team]
        assert (row.wins, row.remaining) == (wins[team], sum(team in game[1:] for game in open_games))
        assert row.expected_wins == pytest.approx(expected[team]) and row.odds == pytest.approx(odds[team], abs=0.02)
    assert found[2025, 4].odds == pytest.approx(0.5, abs=0.02)


def test_impact_is_the_exact_ridge_solution(spark):
    random = np.random.default_rng(5)
    skill, paired, minutes = random.normal(0, 12, 16), [], []
    for game in range(60):
        one, other = random.choice([1, 2, 3, 4], 2, replace=False)
        played = {int(team): {int(who): float(random.integers(5, 44)) for who in range(4 * team - 4, 4 * team)} for team in (one, other)}
        score = sum(sign * skill[who] * spent / 48 for team, sign in ((one, 1), (other, -1)) for who, spent in played[team].items())
        scores = (100 + round(score + random.normal(0, 3)), 100)
        for team, rival, own, opp in ((one, other, *scores), (other, one, *scores[::-1])):
            paired.append((2026, game, int(team), int(rival), own, opp, 96.0 + game % 7))
            minutes += [(2026, game, int(team), who, spent, True) for who, spent in played[int(team)].items()]
    paired += [(2026, 60, 1, 2, None, 100, 99.0), (2026, 61, 1, 2, 150, 100, 0.0)]
    minutes += [(2026, 61, 1, 99, 20.0, True), (2026, 3, 1, 98, None, False), (2024, 1, 1, 99, 20.0, True)]

    used = [row for row in paired if row[4] is not None and row[6] > 0]
    x, y = np.zeros((len(used), 16)), np.array([100 * (own - opp) / poss for *_, own, opp, poss in used])
    for row, (_, game, team, rival, *_) in enumerate(used):
        for _, in_game, side, who, spent, _ in minutes:
            if in_game == game and who < 16:
                x[row, who] += (side == team) * spent / 48 - (side == rival) * spent / 48
    fold = np.array([row[1] % 5 for row in used])

    def ridge(rows, penalty):
        return np.linalg.solve(x[rows].T @ x[rows] + penalty * np.eye(16), x[rows].T @ y[rows])

    errors = {p: sum(((y - x @ ridge(fold != out, p))[fold == out] ** 2).sum() for out in range(5)) for p in (10, 100, 1000, 10000)}
    best = min(errors, key=errors.get)
    found = {(r.season, r.athlete_id): r for r in player_impact(
        spark.createDataFrame(paired, "season long, game_id long, team_id long, opponent_team_id long, team_score long, opp_team_score long, poss double"),
        spark.createDataFrame(minutes, "season long, game_id long, team_id long, athlete_id long, minutes double, played boolean"),
    ).collect()}
    assert found.keys() == {*((2026, who) for who in range(16)), (2026, 99), (2024, 99)}
    assert [found[2026, who].impact for who in range(16)] == pytest.approx(ridge(fold >= 0, best), abs=1e-6)
    assert found[2026, 0].penalty == best and tuple(found[2026, 99])[2:] == (1, 20.0, best, 0.0)
    assert tuple(found[2024, 99])[2:] == (1, 20.0, 10_000, 0.0)


def test_similar_seasons_are_the_true_nearest(spark):
    random = np.random.default_rng(3)
    points = random.normal(size=(600, len(PROFILE))) * np.linspace(3, 0.1, len(PROFILE))
    points[100:140] = points[100]  # equal profiles, ordered by season and athlete
    rows = [(2020 + at % 4, at // 4, [float(value) for value in point]) for at, point in enumerate(points)]
    profiles = spark.createDataFrame(rows, "season long, athlete_id long, profile array<double>").persist()
    found = {}
    for r in similar_seasons(profiles, k=4, cell=20).orderBy("rank").collect():
        found.setdefault((r.season, r.athlete_id), []).append((r.distance, r.similar_season, r.similar_athlete_id))
    for season, athlete, profile in rows:
        apart = sorted((float(np.linalg.norm(np.subtract(profile, other))), s, a) for s, a, other in rows if a != athlete)[:4]
        assert [row[1:] for row in found[season, athlete]] == [row[1:] for row in apart]
        assert [row[0] for row in found[season, athlete]] == pytest.approx([row[0] for row in apart])
    few = similar_seasons(profiles.where("athlete_id < 2 AND season = 2020")).collect()
    assert [(r.athlete_id, r.rank, r.similar_athlete_id) for r in sorted(few)] == [(0, 1, 1), (1, 1, 0)]
    assert similar_seasons(profiles.limit(0)).count() == 0
    profiles.unpersist()
