"""Small raw feed tables built by the tests, in the raw feed's column types.

Every name, id and stat line here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from courtline.sources.scans import RawTables

STATS = ("field_goals_made", "field_goals_attempted", "three_point_field_goals_made",
         "three_point_field_goals_attempted", "free_throws_made", "free_throws_attempted",
         "offensive_rebounds", "defensive_rebounds", "assists", "steals", "blocks")

PLAYER_SCHEMA = (
    "game_id long, season long, season_type long, game_date date, athlete_id double, "
    "athlete_display_name string, athlete_position_abbreviation string, athlete_jersey string, "
    "team_id long, opponent_team_id long, team_score long, opponent_team_score long, home_away string, "
    "did_not_play boolean, minutes double, "
    + ", ".join(f"{s} double" for s in STATS) + ", turnovers double, fouls double, points double"
)
TEAM_SCHEMA = (
    "game_id long, season long, season_type long, game_date date, team_id long, "
    "team_display_name string, team_abbreviation string, team_color string, team_alternate_color string, "
    "opponent_team_id long, team_score long, opponent_team_score long, team_home_away string, "
    + ", ".join(f"{s} double" for s in STATS)
    + ", fouls double, turnovers double, team_turnovers double, total_turnovers double"
)
SCHEDULE_SCHEMA = "id long, season long, season_type long, type_id long, notes_headline string"
CORE_SCHEMA = "season long, athlete_id long, draft_year double"
LISTING_SCHEMA = "path string, modification_time timestamp, length long"


def day(n: int) -> dt.date:
    return dt.date(2025, 11, 1) + dt.timedelta(days=n)


def player_row(game_id, athlete_id, team_id, opponent=None, n=0, season=2026, season_type=2,
               minutes=30.0, **stats):
    line = {s: 2.0 for s in STATS}
    line.update(field_goals_made=4.0, field_goals_attempted=9.0, three_point_field_goals_made=1.0,
                three_point_field_goals_attempted=3.0, free_throws_made=2.0, free_throws_attempted=3.0)
    line.update(turnovers=1.0, fouls=2.0, points=11.0)
    line.update(stats)
    if minutes is None:
        line = {k: None for k in line}
    row = dict(game_id=game_id, season=season, season_type=season_type, game_date=day(n),
               athlete_id=None if athlete_id is None else float(athlete_id),
               athlete_display_name=f"Player {athlete_id}", athlete_position_abbreviation="G",
               athlete_jersey="7", team_id=team_id,
               opponent_team_id=opponent if opponent is not None else (team_id % 30) + 1,
               team_score=100, opponent_team_score=98, home_away="home", did_not_play=minutes is None,
               minutes=minutes, **line)
    return row


def team_row(game_id, team_id, opponent, n=0, season=2026, season_type=2, score=100, opp_score=98,
             color="aa0000", alt="ffffff", **stats):
    line = {s: 20.0 for s in STATS}
    line.update(field_goals_made=38.0, field_goals_attempted=85.0, three_point_field_goals_made=12.0,
                three_point_field_goals_attempted=34.0, free_throws_made=12.0, free_throws_attempted=16.0,
                offensive_rebounds=10.0, defensive_rebounds=33.0)
    line.update(fouls=19.0, turnovers=13.0, team_turnovers=1.0, total_turnovers=14.0)
    line.update(stats)
    return dict(game_id=game_id, season=season, season_type=season_type, game_date=day(n),
                team_id=team_id, team_display_name=f"Team {team_id}", team_abbreviation=f"T{team_id}",
                team_color=color, team_alternate_color=alt, opponent_team_id=opponent,
                team_score=score, opponent_team_score=opp_score, team_home_away="home", **line)


def frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tables(spark: SparkSession, players=(), teams=(), schedule=None, core=None,
           listing=None) -> RawTables:
    return RawTables(
        player_box=frame(spark, list(players), PLAYER_SCHEMA),
        team_box=frame(spark, list(teams), TEAM_SCHEMA),
        schedules=None if schedule is None else frame(spark, schedule, SCHEDULE_SCHEMA),
        player_core=None if core is None else frame(spark, core, CORE_SCHEMA),
        landing_files=None if listing is None else frame(spark, listing, LISTING_SCHEMA),
    )
