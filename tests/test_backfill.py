"""Month-end snapshots against runs of one date alone, on a made-up league whose last month has a bad row."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace


from builders import player_row, tables, team_row
from courtline.plans.backfill import snapshot_backfill

MONTHS = ["2025-11-30", "2025-12-31", "2026-01-31"]


def _league(spark):
    """Every team plays once a month; games end tied, so that the league's ratings agree."""
    teams, players = [], []
    for month, n in enumerate((0, 40, 75)):
        for g in range(15):
            home, away, game = 2 * g + 1, 2 * g + 2, 100 * month + g
            teams += [team_row(game, home, away, n=n, opp_score=100), team_row(game, away, home, n=n, opp_score=100)]
            # In December the players of the first team have moved to the second, and back.
            for team, other in ((home, away), (away, home)):
                squad = 3 - team if month == 1 and g == 0 else team
                players += [player_row(game, 1000 * squad + k, team, opponent=other, n=n, points=20.0) for k in range(5)]
    players += [players[0], player_row(7, None, 1, n=0, minutes=None), player_row(8, 5, 1, n=41, season_type=3)]
    teams[-1]["team_score"] = teams[-1]["opponent_team_score"] = 100
    players.append(player_row(214, 77, 30, opponent=29, n=75, minutes=80.0, points=0.0))
    schedule = [dict(id=g, season=2026, season_type=2, type_id=1) for g in range(15)] + [
        dict(id=999, season=2026, season_type=2, type_id=39)]
    return tables(spark, players=players, teams=teams, schedule=schedule, core=[dict(season=2026, athlete_id=1001, draft_year=2025.0)])


def test_no_games_have_no_dates(spark, out_dir):
    assert snapshot_backfill(spark, tables(spark), out_dir, "made-up").count() == 0
