"""Chances: of the home team to win a game, and of each team to finish among the first.

Game forecasts are running sums over days, so they need no model to be trained or kept.
Season odds are drawn per pair of teams, of which a season has at most 435, however many
games they still play.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.schemas import REAL_TEAM_MAX, REAL_TEAM_MIN, SEASON_TYPE_REGULAR

#: After so many days a game counts half as much for a team's form.
HALF_LIFE_DAYS = 120
#: Even games that each team's form starts with.
EVEN_GAMES = 10
#: Games with an even result and the usual spread of margins that the league's figures start with.
LEAGUE_GAMES, LEAGUE_SPREAD = 100, 13.0
#: The logistic curve comes closest to the normal one at this slope.
NORMAL_SLOPE = 1.702

#: Drawn ends of each season. The standard error of the odds is at most 0.0025.
DRAWS, DRAWS_AT_ONCE = 40_000, 2_000
ODDS_SCHEMA = "season long, team_id long, wins long, losses long, remaining long, expected_wins double, odds double"


def game_forecasts(clean_team: DataFrame) -> DataFrame:
    """The home team's chance to win each regular game, from the games of earlier days alone, and whether it won.

    A team's form is its mean margin, in which recent games weigh more. How far form and the
    home court move a margin, and how widely margins spread, is fitted to all earlier games;
    where form tells nothing, chances stay near one half.
    """
    c = F.col
    key = ["season", "game_date", "game_id", "team_id", "opponent_team_id"]
    margin = c("team_score") - c("opponent_team_score")
    games = clean_team.where((c("team_home_away") == "home") & margin.isNotNull()).groupBy(*key).agg(
        F.avg(margin).alias("margin"), F.max(margin > 0).alias("home_win"))

    # Weights grow with the date instead of fading with age, so that running sums serve every day.
    weight = F.exp(F.datediff("game_date", F.lit("2000-01-01").cast("date")) * (math.log(2) / HALF_LIFE_DAYS))
    sides = games.select("game_date", F.inline(F.array(
        F.struct(c("team_id"), c("margin")), F.struct(c("opponent_team_id").alias("team_id"), (-c("margin")).alias("margin")))))
    days = sides.groupBy("team_id", "game_date").agg(F.sum("margin").alias("margins"), F.count("*").alias("games"))

    def before(name: str | Column, window) -> Column:
        return F.coalesce(F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))

    own_days = Window.partitionBy("team_id").orderBy("game_date")
    form = before(c("margins") * weight, own_days) / (before(c("games") * weight, own_days) + EVEN_GAMES * weight)
    forms = days.select("team_id", "game_date", form.alias("form"))
    lead = games.join(forms.withColumnRenamed("form", "home_form"), ["team_id", "game_date"]).join(
        forms.select(c("team_id").alias("opponent_team_id"), "game_date", c("form").alias("away_form")),
        ["opponent_team_id", "game_date"]).withColumn("lead", c("home_form") - c("away_form"))

    # One row per day with a game: this window stays as small as the calendar.
    league = lead.groupBy("game_date").agg(
        F.count("*").alias("n"), F.sum("margin").alias("m"), F.sum(c("margin") ** 2).alias("mm"),
        F.sum(c("lead") * c("margin")).alias("lm"), F.sum(c("lead") ** 2).alias("ll"))
    all_days = Window.partitionBy(F.lit(0)).orderBy("game_date")
    n = before("n", all_days) + LEAGUE_GAMES
    fitted = league.select(
        "game_date", (before("m", all_days) / n).alias("home_court"),
        (before("lm", all_days) / (before("ll", all_days) + LEAGUE_GAMES)).alias("per_lead"),
        F.sqrt((before("mm", all_days) + LEAGUE_GAMES * LEAGUE_SPREAD ** 2) / n).alias("spread"))
    expected = (c("home_court") + c("per_lead") * c("lead")) / c("spread")
    # Far beyond any real margin; keeps the chance strictly between 0 and 1.
    bounded = F.greatest(F.least(expected, F.lit(10.0)), F.lit(-10.0))
    return lead.join(fitted, "game_date").select(
        "season", "game_date", "game_id", c("team_id").alias("home_team_id"), c("opponent_team_id").alias("away_team_id"),
        (1 / (1 + F.exp(-NORMAL_SLOPE * bounded))).alias("home_win_probability"), "home_win")


def playoff_odds(clean_team: DataFrame, entries: DataFrame, excluded: DataFrame,
                 as_of: Column | None = None, places: int = 16) -> DataFrame:
    """Each team's chance to finish among its season's first ``places`` by wins, seen from ``as_of``.

    ``entries`` are the schedule's latest rows and ``excluded`` its games that don't count.
    ``as_of`` is a date, by default 31 January of the year ``season``. Open games are won in
    proportion to both teams' odds so far. Equal wins are ordered by lot. Draws are seeded by
    the season, so a rerun gives the same odds.
    """
    c = F.col
    day = F.make_date(c("season"), F.lit(1), F.lit(31)) if as_of is None else as_of
    played = clean_team.where(c("game_date") <= day).select("season", "game_id", "team_id", "team_score", "opponent_team_score")
    results = played.groupBy("season", "team_id").agg(
        F.count_if(c("team_score") > c("opponent_team_score")).alias("wins"),
        F.count_if(c("team_score") < c("opponent_team_score")).alias("losses"))

    home, away = c("home_team_id"), c("away_team_id")
    regular = entries.where(
        (c("season_type") == SEASON_TYPE_REGULAR) & (home != away)
        & home.between(REAL_TEAM_MIN, REAL_TEAM_MAX) & away.between(REAL_TEAM_MIN, REAL_TEAM_MAX))
    done = played.select(c("season").alias("in_season"), c("game_id").alias("in_game"), "team_id")
    pairs = (
        regular.join(excluded, ["season", "game_id"], "left_anti")
        .join(done, (c("season") == c("in_season")) & (c("game_id") == c("in_game")) & c("team_id").isin(home, away), "left_anti")
        .groupBy("season", F.least(home, away).alias("one"), F.greatest(home, away).alias("other"))
        .agg(F.count("*").alias("games"))
    )

    # Defined here, so that the code travels with the job and workers need no copy of this package.
    def drawn(results: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        season = int((results if len(results) else pairs)["season"].iloc[0])
        pairs = pairs.sort_values(["one", "other"])
        teams = np.unique(np.concatenate([results["team_id"], pairs["one"], pairs["other"]]).astype(np.int64))
        wins, losses = np.zeros((2, len(teams)), np.int64)
        at = np.searchsorted(teams, results["team_id"])
        wins[at], losses[at] = results["wins"], results["losses"]

        one, other, games = np.searchsorted(teams, pairs["one"]), np.searchsorted(teams, pairs["other"]), pairs["games"].to_numpy(np.int64)
        share = (wins + 1) / (wins + losses + 2)
        better, worse = share[one] * (1 - share[other]), share[other] * (1 - share[one])
        chance = better / (better + worse)
        first, second = np.eye(len(teams))[one], np.eye(len(teams))[other]

        inside, random = np.zeros(len(teams)), np.random.default_rng(abs(season))
        for _ in range(DRAWS // DRAWS_AT_ONCE):
            won = random.binomial(games, chance, (DRAWS_AT_ONCE, len(games)))
            final = wins + won @ first + (games - won) @ second
            above = (final[:, None, :] > final[:, :, None]).sum(axis=2)
            level = (final[:, None, :] == final[:, :, None]).sum(axis=2)
            inside += np.clip((places - above) / level, 0, 1).sum(axis=0)
        return pd.DataFrame({
            "season": season, "team_id": teams, "wins": wins, "losses": losses,
            "remaining": (games @ (first + second)).astype(np.int64),
            "expected_wins": wins + (games * chance) @ first + (games * (1 - chance)) @ second, "odds": inside / DRAWS,
        })

    return results.groupBy("season").cogroup(pairs.groupBy("season")).applyInPandas(drawn, ODDS_SCHEMA)
