"""Team strength beyond season totals: adjusted for opponents, and followed from day to day.

Both start from the paired team rows. Adjusted ratings need all games of a season at once,
but only as one row per pair of teams, and cleaning leaves at most 30 teams: each season's
equations are solved directly in its own small group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.schemas import EPS

ADJUSTED_SCHEMA = "season long, team_id long, games long, margin double, schedule double, adjusted double"


def adjusted_team_ratings(paired: DataFrame) -> DataFrame:
    """Each team's mean margin per 100 possessions, corrected for the opponents it met.

    ``adjusted`` is ``margin`` plus ``schedule``, the mean adjusted rating of the
    opponents over the team's games. Games count whose two lines have a score and whose
    possessions are positive. Ratings of teams that no chain of games links can't be
    compared; within each linked group they average 0. Where a line names an opponent whose
    own line names another, no ratings solve all equations, and the nearest ones are given.
    """
    scores = F.col("team_score") - F.col("opp_team_score")
    meetings = (
        paired.where((F.col("poss") > 0) & scores.isNotNull())
        .groupBy("season", "team_id", "opponent_team_id")
        .agg(F.count("*").alias("games"), F.sum(100 * scores / F.col("poss")).alias("margins"))
    )

    # Defined here, so that the code travels with the job and workers need no copy of this package.
    def solved(season: pd.DataFrame) -> pd.DataFrame:
        teams, ends = np.unique(season[["team_id", "opponent_team_id"]].to_numpy(), return_inverse=True)
        own, other = ends.reshape(-1, 2).T
        met, margins = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
        np.add.at(met, (own, other), season["games"])
        np.add.at(margins, own, season["margins"])
        linked = np.eye(len(teams)) + met + met.T > 0
        for _ in range(len(teams).bit_length()):
            linked = linked.astype(float) @ linked > 0
        games = met.sum(axis=1)
        # The sum over each linked group, added to its equations, sets the constant that they leave open to 0.
        adjusted = np.linalg.lstsq(np.diag(games) - met + linked, margins)[0]
        rated = games > 0
        teams, games, margins, adjusted, met = teams[rated], games[rated], margins[rated], adjusted[rated], met[rated] @ adjusted
        return pd.DataFrame({
            "season": season["season"].iloc[0], "team_id": teams, "games": games.astype(int),
            "margin": margins / games, "schedule": met / games, "adjusted": adjusted,
        })

    return meetings.groupBy("season").applyInPandas(solved, ADJUSTED_SCHEMA)


def team_rating_history(paired: DataFrame) -> DataFrame:
    """Each team's season-to-date ratings after every day with a game, and how far the day moved the net rating.

    Only games up to the day count, so later games never change earlier rows, and the
    last row of a season holds the season's ratings. A game whose lines bear two dates
    counts as one game from the first of them on. The window holds one team's season.
    """
    first = F.min("game_date").over(Window.partitionBy("season", "team_id", "game_id"))
    days = (
        paired.withColumn("new_game", F.when(F.col("game_date") == first, F.col("game_id")))
        .groupBy("season", "team_id", "game_date")
        .agg(
            F.count_distinct("new_game").alias("gp"), F.sum("poss").alias("poss"),
            F.coalesce(F.sum("team_score"), F.lit(0)).alias("pts"),
            F.coalesce(F.sum("opponent_team_score"), F.lit(0)).alias("opp_pts"),
        )
    )
    season = Window.partitionBy("season", "team_id").orderBy("game_date")
    so_far = season.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = F.col
    running = days.withColumns({name: F.sum(name).over(so_far) for name in ("gp", "poss", "pts", "opp_pts")})
    rated = running.withColumns({
        "off_rtg": 100 * c("pts") / (c("poss") + EPS), "def_rtg": 100 * c("opp_pts") / (c("poss") + EPS),
    }).withColumns({"net_rtg": c("off_rtg") - c("def_rtg"), "pace": c("poss") / (c("gp") + EPS)})
    return rated.select(
        "season", "team_id", "game_date", "gp", "off_rtg", "def_rtg", "net_rtg", "pace",
        (c("net_rtg") - F.lag("net_rtg").over(season)).alias("net_change"),
    )
