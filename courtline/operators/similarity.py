"""The most alike seasons of athletes, found exactly without comparing all pairs.

Profiles are cut into cells by planes, fitted to a bounded sample. Each profile first meets
the profiles of its own cell. That gives a distance within which its nearest ones must lie, and
only cells that reach into it are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = (
    "minutes", "points", "three_point_field_goals_made", "free_throws_attempted", "offensive_rebounds",
    "defensive_rebounds", "assists", "steals", "blocks", "turnovers",
)
#: Profiles that a cell should hold. With more than SAMPLE / 16 cells' worth of profiles, cells grow.
CELL = 512
#: Profiles that the planes are fitted to.
SAMPLE = 16_384
#: Profiles compared with a whole cell at once.
AT_ONCE = 64


def season_profiles(clean_player: DataFrame) -> DataFrame:
    """Per season and athlete, ten numbers per game, each standardised among the season's athletes."""
    def each(of) -> list:
        return [of(name).alias(name) for name in PROFILE]

    games = F.count_distinct("game_id")
    means = clean_player.where("played").groupBy("season", "athlete_id").agg(
        *each(lambda name: F.coalesce(F.sum(name), F.lit(0.0)) / games))
    league = means.groupBy("season").agg(
        *(F.avg(name).alias(f"{name}_mean") for name in PROFILE), *(F.stddev_pop(name).alias(f"{name}_spread") for name in PROFILE))
    scores = [
        F.when(F.col(f"{name}_spread") > 0, (F.col(name) - F.col(f"{name}_mean")) / F.col(f"{name}_spread")).otherwise(0.0)
        for name in PROFILE
    ]
    return means.join(league, "season").select("season", "athlete_id", F.array(*scores).alias("profile"))


def _planes(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cuts at medians, level by level, and the lower and upper bounds of the cells that they leave."""
    inner, width = 2**depth - 1, len(PROFILE)
    axes, cuts = np.zeros(inner, int), np.zeros(inner)
    lower, upper = np.full((2 * inner + 1, width), -np.inf), np.full((2 * inner + 1, width), np.inf)
    held = {0: sample}
    for node in range(inner):
        rows = held.pop(node)
        if len(rows):
            axes[node] = np.argmax(rows.max(axis=0) - rows.min(axis=0))
            cuts[node] = np.median(rows[:, axes[node]])
        right = rows[:, axes[node]] > cuts[node]
        for child, part in ((2 * node + 1, rows[~right]), (2 * node + 2, rows[right])):
            held[child], lower[child], upper[child] = part, lower[node], upper[node]
        upper[2 * node + 1, axes[node]] = lower[2 * node + 2, axes[node]] = cuts[node]
    return axes, cuts, lower[inner:], upper[inner:]


def similar_seasons(profiles: DataFrame, k: int = 5, cell: int = CELL) -> DataFrame:
    """The ``k`` nearest profiles of other athletes in any season, by distance, then season and athlete.

    Fewer only where fewer profiles of other athletes exist. ``profiles`` is read several
    times, so it should be kept.
    """
    sample = profiles.orderBy(F.xxhash64("season", "athlete_id")).limit(SAMPLE).select("profile").collect()
    wanted = max(profiles.count() / cell, 1)
    depth = max(min(int(np.ceil(np.log2(wanted))), int(np.log2(max(len(sample), 16) / 16))), 0)
    axes, cuts, lower, upper = _planes(np.array([row.profile for row in sample], float).reshape(-1, len(PROFILE)), depth)
    at_once = AT_ONCE

    # Defined here, so that the code travels with the job and workers need no copy of this package.
    def located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                points, node = np.stack(rows["profile"]), np.zeros(len(rows), int)
                for _ in range(depth):
                    node = 2 * node + 1 + (points[np.arange(len(rows)), axes[node]] > cuts[node])
                yield rows.assign(cell=node - len(axes))

    def distances(asked: pd.DataFrame, members: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
        """Some of the asked profiles at a time, with their distances to all members; infinite to the same athlete."""
        others, athletes = np.stack(members["profile"]), members["athlete_id"].to_numpy()
        for start in range(0, len(asked), at_once):
            part = asked.iloc[start:start + at_once]
            squares = np.zeros((len(part), len(members)))
            for own, other in zip(np.stack(part["profile"]).T, others.T, strict=True):
                squares += (own[:, None] - other) ** 2
            squares[part["athlete_id"].to_numpy()[:, None] == athletes] = np.inf
            yield part, np.sqrt(squares)

    def reached(members: pd.DataFrame) -> pd.DataFrame:
        """Each profile once for every cell that may hold one of its nearest, its own included."""
        found = []
        for part, apart in distances(members, members):
            within = np.partition(apart, k - 1, axis=1)[:, k - 1] if apart.shape[1] >= k else np.full(len(part), np.inf)
            points = np.stack(part["profile"])[:, None]
            gaps = np.sqrt((np.maximum(np.maximum(lower - points, points - upper), 0) ** 2).sum(axis=2))
            # A little wider than exact, as both sides are rounded.
            row, cells = np.nonzero(gaps <= within[:, None] * (1 + 1e-9))
            found.append(part.iloc[row].assign(cell=cells))
        return pd.concat(found)

    def nearest(asked: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"season": [], "athlete_id": [], "similar_season": [], "similar_athlete_id": [], "distance": []})]
        if len(members) and len(asked):
            members = members.sort_values(["season", "athlete_id"])
            for part, apart in distances(asked, members):
                best = np.argsort(apart, axis=1, kind="stable")[:, :k]
                row, alike = np.repeat(np.arange(len(part)), best.shape[1]), members.iloc[best.ravel()]
                found.append(pd.DataFrame({
                    "season": part["season"].to_numpy()[row], "athlete_id": part["athlete_id"].to_numpy()[row],
                    "similar_season": alike["season"].to_numpy(), "similar_athlete_id": alike["athlete_id"].to_numpy(),
                    "distance": apart[row, best.ravel()],
                }))
        return pd.concat(found[1:] or found)

    schema = "season long, athlete_id long, profile array<double>, cell long"
    cells = profiles.mapInPandas(located, schema)
    asked = cells.groupBy("cell").applyInPandas(reached, schema)
    pairs = asked.groupBy("cell").cogroup(cells.groupBy("cell")).applyInPandas(
        nearest, "season long, athlete_id long, similar_season long, similar_athlete_id long, distance double")
    order = Window.partitionBy("season", "athlete_id").orderBy("distance", "similar_season", "similar_athlete_id")
    return pairs.where(F.col("distance") < float("inf")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "season", "athlete_id", F.col("rank").cast("long").alias("rank"), "similar_season", "similar_athlete_id", "distance")
