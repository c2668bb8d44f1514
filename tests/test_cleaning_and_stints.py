"""Cleaning drops and repairs, and stint resolution, on hand-built rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from builders import player_row, tables, team_row
from courtline.plans.feed import Feed


def test_drops_are_counted_under_their_first_reason(spark):
    players = [
        player_row(1, 10, 1, n=0),
        player_row(1, 10, 1, n=0),                      # exact repeat
        player_row(2, 11, 1, n=1, season_type=1),      # preseason
        player_row(2, 11, 1, n=1, season_type=1),      # repeat of a preseason row
        player_row(3, 12, 1, n=2),                      # all-star game per schedule
        player_row(4, 13, 700001, n=3),                 # exhibition squad
        player_row(5, None, 2, n=4),                    # no athlete id
        player_row(6, 14, 2, opponent=800011, n=5),     # real team against a visiting club: kept
    ]
    schedule = [dict(id=3, season=2026, season_type=2, type_id=4, notes_headline=None),
                dict(id=3, season=2026, season_type=2, type_id=1, notes_headline=None)]
    feed = Feed(spark, tables(spark, players=players, teams=[team_row(1, 1, 2)], schedule=schedule))
    counts = {(r.table_name, r.reason): r.rows for r in feed.drop_counts.collect()}
    assert counts == {
        ("player_box", "repeated"): 2,
        ("player_box", "non_regular_season"): 1,
        ("player_box", "non_counting_game"): 1,
        ("player_box", "exhibition_team"): 1,
        ("player_box", "null_athlete_id"): 1,
    }
    kept = sorted(r.game_id for r in feed.clean_player.collect())
    assert kept == [1, 6]
    assert feed.clean_player.count() + sum(counts.values()) == len(players)


def test_nan_is_missing_and_zero_minutes_count_as_played(spark):
    rows = [player_row(1, 10, 1, minutes=0.0), player_row(2, 10, 1, n=1, minutes=None),
            player_row(3, 10, 1, n=2, minutes=float("nan"))]
    rows[2] = {k: (float("nan") if v is None else v) for k, v in rows[2].items()}
    clean = Feed(spark, tables(spark, players=rows)).clean_player
    played = {r.game_id: (r.played, r.minutes) for r in clean.collect()}
    assert played[1] == (True, 0.0)
    assert played[2] == (False, None)
    assert played[3][0] is False and played[3][1] is None


def test_colours_prefixed_and_turnovers_repaired(spark):
    teams = [team_row(1, 1, 2, color="#abc", alt=""), team_row(1, 2, 1, color=None, alt="ABC",
                                                               turnovers=15.0, total_turnovers=0.0)]
    clean = {r.team_id: r for r in Feed(spark, tables(spark, teams=teams)).clean_team.collect()}
    assert clean[1].team_color == "##abc" and clean[1].team_alternate_color is None
    assert clean[2].team_color is None and clean[2].team_alternate_color == "#ABC"
    assert clean[2].possession_turnovers == 15.0 and clean[2].turnovers_repaired
    assert clean[1].possession_turnovers == 14.0 and not clean[1].turnovers_repaired


def test_teams_a_b_a_give_three_stints_and_unplayed_games_never_split(spark):
    rows = [
        player_row(1, 10, 5, n=0), player_row(2, 10, 5, n=1, minutes=None),
        player_row(3, 10, 5, n=2), player_row(4, 10, 7, n=3), player_row(5, 10, 7, n=40),
        player_row(6, 10, 5, n=41), player_row(7, 20, 5, n=0),
    ]
    core = [dict(season=2026, athlete_id=20, draft_year=2025.0),
            dict(season=2026, athlete_id=10, draft_year=float("nan"))]
    feed = Feed(spark, tables(spark, players=rows, core=core))
    stints = {r.stint_id: r for r in feed.stints.collect()}
    assert sorted(stints) == ["10-5-1", "10-5-3", "10-7-2", "20-5-1"]
    assert stints["10-5-1"].gp == 2
    assert (stints["10-5-1"].start_date.day, stints["10-5-1"].end_date.day) == (1, 3)
    assert stints["10-7-2"].acquisition_type == "team_change"
    assert stints["10-7-2"].boundary_source == "game_log_inference"
    assert stints["10-5-1"].acquisition_type == "season_start"
    assert stints["20-5-1"].acquisition_type == "rookie_debut"
    assert stints["20-5-1"].boundary_source == "draft_data"
    games = {r.game_id: r.stint_id for r in feed.games_with_stint.where(F.col("athlete_id") == 10).collect()}
    assert games[2] is None and games[6] == "10-5-3"
    multi = feed.multi_stint_players.collect()[0]
    assert (multi.stints, multi.athletes) == (4, 1)


def test_game_possessions_match_a_worked_game(spark):
    home = team_row(1, 1, 2)
    away = team_row(1, 2, 1, score=98, opp_score=100, field_goals_made=36.0, field_goals_attempted=88.0,
                    offensive_rebounds=12.0, defensive_rebounds=30.0, free_throws_attempted=20.0,
                    total_turnovers=12.0, turnovers=12.0, team_turnovers=0.0)
    feed = Feed(spark, tables(spark, teams=[home, away, team_row(2, 3, 4)]))
    e = 1e-9
    own = 85 + 0.4 * 16 - 1.07 * (10 / (10 + 30 + e)) * (85 - 38) + 14
    other = 88 + 0.4 * 20 - 1.07 * (12 / (12 + 33 + e)) * (88 - 36) + 12
    poss = {r.team_id: r.poss for r in feed.game_possessions.collect()}
    assert set(poss) == {1, 2}
    assert math.isclose(poss[1], 0.5 * (own + other), rel_tol=1e-12)
    assert poss[1] == poss[2]
    ratings = {r.team_id: r for r in feed.team_ratings.collect()}
    assert math.isclose(ratings[1].off_rtg, 100 * 100 / (poss[1] + e), rel_tol=1e-12)
    assert ratings[1].primary_color == "#aa0000"
