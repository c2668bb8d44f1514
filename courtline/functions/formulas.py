"""Possession and rating formulas, as Spark column expressions.

The method is Dean Oliver's (Basketball on Paper): possessions estimated from
both teams' box lines, team ratings per 100 possessions, and individual
offensive and defensive ratings from season totals. ``EPS`` sits exactly where
each formula has it, so 0/0 gives 0. Terms are returned as levels of
(name, expression) stages: a term refers only to inputs and to terms of
earlier levels, so a caller adds each level with one ``withColumns`` and can
audit any intermediate term.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.schemas import EPS

# Weight of free-throw attempts in a possession estimate.
FT_WEIGHT = 0.4
# Weight of missed field goals not rebounded by the offence.
MISSED_FG_WEIGHT = 1.07
# Weight of free-throw attempts in true-shooting attempts.
TS_FT_WEIGHT = 0.44


def c(name: str) -> Column:
    return F.col(name)


def div(a: Column, b: Column) -> Column:
    """a / b; null rather than an error in the degenerate case of an exact zero divisor."""
    return F.try_divide(a, b)


def sq(x: Column) -> Column:
    return F.pow(x, F.lit(2.0))


def game_possessions_expr() -> Column:
    """Possessions of one game from a paired team row; nulls count as 0.

    Both teams' estimates are averaged, each weighting missed field goals by
    the share the offence did not rebound.
    """
    z = {n: F.coalesce(c(n), F.lit(0.0)) for n in (
        "fg", "fga", "fta", "orb", "drb", "tov",
        "opp_fg", "opp_fga", "opp_fta", "opp_orb", "opp_drb", "opp_tov",
    )}
    own = (
        z["fga"] + FT_WEIGHT * z["fta"]
        - MISSED_FG_WEIGHT * div(z["orb"], z["orb"] + z["opp_drb"] + EPS) * (z["fga"] - z["fg"])
        + z["tov"]
    )
    other = (
        z["opp_fga"] + FT_WEIGHT * z["opp_fta"]
        - MISSED_FG_WEIGHT * div(z["opp_orb"], z["opp_orb"] + z["drb"] + EPS) * (z["opp_fga"] - z["opp_fg"])
        + z["opp_tov"]
    )
    return 0.5 * (own + other)


def _terms(*pairs: tuple[str, str]) -> list[tuple[str, Column]]:
    """(name, SQL expression) pairs as columns; one parse per term."""
    return [(name, F.expr(text)) for name, text in pairs]


# SQL text of the weights and the divisor guard, so the terms read as formulas.
_E = repr(EPS)
_FT = f"{FT_WEIGHT!r}D"
_MISS = f"{MISSED_FG_WEIGHT!r}D"


def offense_stages() -> list[list[tuple[str, Column]]]:
    """Offensive terms on season sums joined to team context.

    Needs mp, fg, fga, tp, ft, fta, orb, ast, tov, pts and the team_/opp_
    context columns; ``has_context`` is false for rows without context.
    """
    return [_terms(
        ("floor_share", f"try_divide(mp, team_mp / 5 + {_E})"),
        ("q_on", f"1.14D * try_divide(team_ast - ast, team_fg + {_E})"),
        ("q_off", f"try_divide(try_divide(team_ast, team_mp + {_E}) * mp * 5 - ast, "
                  f"try_divide(team_fg, team_mp + {_E}) * mp * 5 - fg + {_E})"),
        ("mate_eff", f"try_divide((team_pts - team_ft) - (pts - ft), 2 * (team_fga - fga) + {_E})"),
        ("ft_miss", f"pow(1 - try_divide(ft, fta + {_E}), 2)"),
        ("team_sp", f"team_fg + (1 - pow(1 - try_divide(team_ft, team_fta + {_E}), 2)) * team_fta * {_FT}"),
        ("orb_pct", f"try_divide(team_orb, team_orb + opp_drb + {_E})"),
    ), _terms(
        ("q_raw", "floor_share * q_on + q_off * (1 - floor_share)"),
        ("play_pct", f"try_divide(team_sp, team_fga + team_fta * {_FT} + team_tov + {_E})"),
    ), _terms(
        ("q_assist", "CASE WHEN NOT has_context THEN CAST(NULL AS DOUBLE) "
                     "WHEN q_raw IS NULL OR isnan(q_raw) THEN 0.0D "
                     "ELSE least(greatest(q_raw, 0.0D), 1.3D) END"),
        ("orb_w", f"try_divide((1 - orb_pct) * play_pct, "
                  f"(1 - orb_pct) * play_pct + orb_pct * (1 - play_pct) + {_E})"),
    ), _terms(
        ("own_credit", f"1 - 0.5D * try_divide(pts - ft, 2 * fga + {_E}) * q_assist"),
        ("keep", f"1 - try_divide(team_orb, team_sp + {_E}) * orb_w * play_pct"),
        ("orb_part", "orb * orb_w * play_pct"),
    ), _terms(
        ("scoring", f"(fg * own_credit + 0.5D * mate_eff * ast + (1 - ft_miss) * {_FT} * fta) * keep "
                    "+ orb_part"),
        ("pts_fg", "2 * (fg + 0.5D * tp) * own_credit"),
        ("pts_ast", f"2 * try_divide(team_fg - fg + 0.5D * (team_3p - tp), team_fg - fg + {_E}) "
                    "* 0.5D * mate_eff * ast"),
    ), _terms(
        ("poss", f"scoring + (fga - fg) * (1 - {_MISS} * orb_pct) + ft_miss * {_FT} * fta + tov"),
        ("produced", f"(pts_fg + pts_ast + ft) * keep + orb_part * try_divide(team_pts, team_sp + {_E})"),
    ), _terms(
        ("off_rtg", f"100 * try_divide(produced, poss + {_E})"),
    )]


def defense_stages() -> list[list[tuple[str, Column]]]:
    """Defensive terms: the team's defensive rating moved 20% toward the
    rating implied by the player's share of stops."""
    return [_terms(
        ("opp_orb_pct", f"try_divide(opp_orb, opp_orb + team_drb + {_E})"),
        ("opp_fg_pct", f"try_divide(opp_fg, opp_fga + {_E})"),
        ("opp_ft_miss", f"pow(1 - try_divide(opp_ft, opp_fta + {_E}), 2)"),
        ("team_def", f"100 * try_divide(opp_pts, team_poss + {_E})"),
    ), _terms(
        ("miss_w", f"try_divide(opp_fg_pct * (1 - opp_orb_pct), "
                   f"opp_fg_pct * (1 - opp_orb_pct) + (1 - opp_fg_pct) * opp_orb_pct + {_E})"),
        ("secured", f"1 - {_MISS} * opp_orb_pct"),
        ("opp_pts_sp", f"try_divide(opp_pts, opp_fg + (1 - opp_ft_miss) * opp_fta * {_FT} + {_E})"),
    ), _terms(
        ("stops_own", "stl + blk * miss_w * secured + drb * (1 - miss_w)"),
        ("stop_rate", f"try_divide(opp_fga - opp_fg - team_blk, team_mp + {_E}) * miss_w * secured "
                      f"+ try_divide(opp_tov - team_stl, team_mp + {_E})"),
    ), _terms(
        ("stops_shared", f"stop_rate * mp + try_divide(pf, team_pf + {_E}) * {_FT} * opp_fta * opp_ft_miss"),
    ), _terms(
        ("stop_pct", f"try_divide((stops_own + stops_shared) * team_mp, team_poss * mp + {_E})"),
    ), _terms(
        ("def_rtg", "team_def + 0.2D * (100 * opp_pts_sp * (1 - stop_pct) - team_def)"),
    )]


def rate_stages() -> list[list[tuple[str, Column]]]:
    """Net rating, true-shooting fraction and minutes per game."""
    return [_terms(
        ("net_rtg", "off_rtg - def_rtg"),
        ("ts_pct", f"try_divide(pts, 2 * (fga + {TS_FT_WEIGHT!r}D * fta) + {_E})"),
        ("min_per_game", f"try_divide(mp, gp + {_E})"),
    )]


def merged_levels(*groups: list[list[tuple[str, Column]]]) -> list[list[tuple[str, Column]]]:
    """Independent level lists merged level by level, so they share projections."""
    depth = max(len(g) for g in groups)
    return [[stage for g in groups if i < len(g) for stage in g[i]] for i in range(depth)]
