"""Declared input schemas and the league rules the operators default to."""

from __future__ import annotations

from pyspark.sql import types as T

# Season types as the feed codes them.
SEASON_TYPE_REGULAR = 2

# Schedule type ids whose games do not count toward regular-season totals:
# 4 is the all-star game, 39 the cup final.
NON_COUNTING_TYPE_IDS = (4, 39)

# Real franchises carry team ids 1 to 30; exhibition squads and visiting
# clubs carry other ids.
REAL_TEAM_MIN = 1
REAL_TEAM_MAX = 30

# Guards a ratio whose divisor can legitimately be zero, so 0/0 gives 0.
EPS = 1e-9

# Player box stats, in feed order, with their short names in the formulas.
PLAYER_STATS = (
    ("field_goals_made", "fg"),
    ("field_goals_attempted", "fga"),
    ("three_point_field_goals_made", "tp"),
    ("three_point_field_goals_attempted", "tpa"),
    ("free_throws_made", "ft"),
    ("free_throws_attempted", "fta"),
    ("offensive_rebounds", "orb"),
    ("defensive_rebounds", "drb"),
    ("assists", "ast"),
    ("steals", "stl"),
    ("blocks", "blk"),
    ("turnovers", "tov"),
    ("fouls", "pf"),
    ("points", "pts"),
)
PLAYER_STAT_COLUMNS = tuple(name for name, _ in PLAYER_STATS)

# Team box stats: the player stats without points, turnovers kept apart.
TEAM_STAT_COLUMNS = (
    "field_goals_made",
    "field_goals_attempted",
    "three_point_field_goals_made",
    "three_point_field_goals_attempted",
    "free_throws_made",
    "free_throws_attempted",
    "offensive_rebounds",
    "defensive_rebounds",
    "assists",
    "steals",
    "blocks",
    "fouls",
)
TEAM_TURNOVER_COLUMNS = ("turnovers", "team_turnovers", "total_turnovers")

L, D, S, B, DT = T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType(), T.DateType()

# (column, type, required) for the raw player box lines a scan returns.
PLAYER_BOX_FIELDS = (
    ("season", L, True),
    ("game_id", L, True),
    ("season_type", L, True),
    ("game_date", DT, True),
    ("athlete_id", L, True),
    ("athlete_display_name", S, True),
    ("athlete_position_abbreviation", S, False),
    ("athlete_jersey", S, False),
    ("team_id", L, True),
    ("opponent_team_id", L, True),
    ("team_score", L, True),
    ("opponent_team_score", L, True),
    ("home_away", S, True),
    ("did_not_play", B, True),
    ("minutes", D, False),
) + tuple((name, D, False) for name in PLAYER_STAT_COLUMNS)

# (column, type, required) for the raw team box lines a scan returns.
TEAM_BOX_FIELDS = (
    ("season", L, True),
    ("game_id", L, True),
    ("season_type", L, True),
    ("game_date", DT, True),
    ("team_id", L, True),
    ("opponent_team_id", L, True),
    ("team_display_name", S, True),
    ("team_abbreviation", S, True),
    ("team_color", S, False),
    ("team_alternate_color", S, False),
    ("team_score", L, True),
    ("opponent_team_score", L, True),
    ("team_home_away", S, True),
) + tuple((name, D, True) for name in TEAM_STAT_COLUMNS + TEAM_TURNOVER_COLUMNS)

SCHEDULE_FIELDS = (
    ("season", L),
    ("game_id", L),
    ("type_id", L),
    ("notes_headline", S),
)

PLAYER_CORE_FIELDS = (
    ("season", L),
    ("athlete_id", L),
    ("draft_year", D),
)

# Input kinds of a season, as named in the landing folder.
INPUT_KINDS = ("player_box", "team_box", "schedule", "player_core")

# Smallest plausible size of a landing file, in bytes.
MIN_INPUT_BYTES = 10_000

# Largest measured join side, in bytes, that adaptive execution may broadcast.
BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024


def struct_of(fields) -> T.StructType:
    """A StructType from (name, type, ...) tuples."""
    return T.StructType([T.StructField(f[0], f[1], True) for f in fields])
