"""What each athlete's minutes do to the margin of a game, given everybody else on the floor.

A season's athletes are fitted together by ridge regression. Spark joins games to minutes;
what reaches a season's group is one small row per athlete and game. The fit only ever
multiplies by those rows, so its memory grows with them and not with the square of the athletes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Penalties to choose from, the preferred one of equals first.
PENALTIES = (10_000, 1_000, 100, 10)
#: Games are predicted from those of the other folds.
FOLDS = 5
#: How far an impact may lie from the exact solution.
TOLERANCE = 1e-8
GAME_MINUTES = 48

IMPACT_SCHEMA = "season long, athlete_id long, games long, mp double, penalty double, impact double"


def player_impact(paired: DataFrame, clean_player: DataFrame) -> DataFrame:
    """Each athlete's effect on the margin per 100 possessions over a whole game, with the penalty of the season.

    Team lines count that have a score on both sides and positive possessions. The penalty is
    the one that best predicts games left out of the fit. Athletes who played in none of these games have
    an impact of 0.
    """
    c = F.col
    own, other, margin = c("team_id"), c("opponent_team_id"), c("team_score") - c("opp_team_score")
    # Both lines of a game say the same with opposite signs, so they are added up on one side.
    games = (
        paired.where((c("poss") > 0) & margin.isNotNull())
        .groupBy("season", "game_id", F.least(own, other).alias("one"), F.greatest(own, other).alias("other"))
        .agg(F.count("*").alias("lines"), F.sum(F.when(own <= other, 100.0).otherwise(-100.0) * margin / c("poss")).alias("margin"))
    )
    sides = games.select("*", F.inline(F.array(
        F.struct(c("one").alias("team_id"), F.lit(1.0).alias("side")), F.struct(c("other").alias("team_id"), F.lit(-1.0).alias("side")))))
    played = clean_player.where("played")
    minutes = played.groupBy("season", "game_id", "team_id", "athlete_id").agg(F.sum("minutes").alias("minutes"))
    shares = minutes.join(sides, ["season", "game_id", "team_id"]).select(
        "season", "athlete_id", "game_id", "one", "other", "lines", "margin",
        (c("side") * c("minutes") / GAME_MINUTES).alias("share"))
    athletes = played.groupBy("season", "athlete_id").agg(F.count_distinct("game_id").alias("games"), F.sum("minutes").alias("mp"))
    rows = athletes.join(shares, ["season", "athlete_id"], "left").fillna(0)

    # Defined here, so that the code travels with the job and workers need no copy of this package.
    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["athlete_id", "game_id", "one", "other", "share"], ignore_index=True)
        game = rows.groupby(["game_id", "one", "other"]).ngroup().to_numpy()
        athletes = rows.drop_duplicates("athlete_id")
        who = np.searchsorted(athletes["athlete_id"], rows["athlete_id"])
        share = rows["share"].to_numpy()
        met = rows.assign(game=game).drop_duplicates("game").sort_values("game")
        lines, margins, fold = met["lines"].to_numpy(float), met["margin"].to_numpy(), met["game_id"].to_numpy() % FOLDS

        def predicted(impact: np.ndarray) -> np.ndarray:
            return np.bincount(game, impact[who] * share, len(met))

        def credited(margins: np.ndarray) -> np.ndarray:
            return np.bincount(who, margins[game] * share, len(athletes))

        def fit(penalty: float, used: np.ndarray) -> np.ndarray:
            """Conjugate gradients. The error is at most what is left of the gradient, divided by the penalty."""
            impact, left = np.zeros(len(athletes)), credited(margins * used)
            step, size = left, left @ left
            for _ in range(2 * len(athletes) + 50):
                if size <= (TOLERANCE * penalty) ** 2:
                    break
                change = credited(predicted(step) * lines * used) + penalty * step
                length = size / (step @ change)
                impact, left = impact + length * step, left - length * change
                size, before = left @ left, size
                step = left + size / before * step
            return impact

        def error(penalty: float) -> float:
            """Squared error over all folds, without the part that no penalty changes."""
            total = 0.0
            for out in range(FOLDS):
                guess = predicted(fit(penalty, fold != out))[fold == out]
                total += guess @ (lines[fold == out] * guess - 2 * margins[fold == out])
            return total

        penalty = min(PENALTIES, key=error)
        return athletes[["season", "athlete_id", "games", "mp"]].assign(
            penalty=float(penalty), impact=fit(penalty, np.ones(len(met), bool)))

    return rows.groupBy("season").applyInPandas(fitted, IMPACT_SCHEMA)
