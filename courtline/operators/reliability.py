"""How far a stint's ratings can be trusted, and which stints are unusual once that is allowed for.

A rating from few possessions is mostly luck. Every stint's games are dealt into two halves,
and how well the halves agree over a season tells how many possessions make a rating worth
as much as the league's average. All frames here hold at most a few hundred stints a season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIDES = ("off", "def")
#: A covariance matrix whose determinant is so small a share of its diagonal's product has no inverse.
SINGULAR = 1e-12


def stint_halves(sequenced: DataFrame) -> DataFrame:
    """Played rows with ``half`` 0 or 1: a stint's games in order go to the halves in turn."""
    games = Window.partitionBy("season", "athlete_id", "stint_id").orderBy("game_date", "game_id")
    return sequenced.withColumn("half", (F.dense_rank().over(games) - 1) % 2)


def stabilization(halves: DataFrame) -> DataFrame:
    """``k_off`` and ``k_def`` per season: the possessions at which a rating is half signal, half noise.

    ``halves`` are ratings per stint and half. Only stints with minutes and possessions in
    both halves count, weighted by h = ab / (a + b) for halves of a and b possessions.
    Noise is the mean of h (x - y)^2, signal the weighted covariance of the halves'
    ratings x and y. Without a positive signal the constant is null.
    """
    stint = ["season", "athlete_id", "team_id", "stint_id"]
    played = halves.where("mp > 0 AND poss > 0").groupBy(*stint).agg(*(
        F.max(F.when(F.col("half") == half, F.col(name))).alias(f"{name}_{half}")
        for half in (0, 1) for name in ("poss", "off_rtg", "def_rtg")
    )).where("poss_0 IS NOT NULL AND poss_1 IS NOT NULL")
    a, b = F.col("poss_0"), F.col("poss_1")
    weighted = played.withColumn("h", a * b / (a + b))

    def mean(x: Column) -> Column:
        return F.try_divide(F.sum(F.col("h") * x), F.sum("h"))

    centers = weighted.groupBy("season").agg(
        *(mean(F.col(f"{side}_rtg_{half}")).alias(f"{side}_mean_{half}") for side in SIDES for half in (0, 1))
    )
    measured = []
    for side in SIDES:
        x, y = (F.col(f"{side}_rtg_{half}") for half in (0, 1))
        noise = F.avg(F.col("h") * (x - y) * (x - y))
        signal = mean((x - F.col(f"{side}_mean_0")) * (y - F.col(f"{side}_mean_1")))
        measured.append(F.when(signal > 0, noise / signal).alias(f"k_{side}"))
    return weighted.join(centers, "season").groupBy("season").agg(*measured)


def shrunk_ratings(stint_ratings: DataFrame, constants: DataFrame, league: DataFrame) -> DataFrame:
    """Each stint's ratings drawn towards the league's: by half at k possessions, wholly at none.

    Where the season has no constant, the league's rating stands for every stint. A
    missing rating stays missing.
    """
    rows = stint_ratings.select("season", "stint_id", "athlete_id", "team_id", "poss", "off_rtg", "def_rtg")
    rows = rows.join(constants, "season", "left").join(league, "season", "left")

    def shrunk(side: str) -> Column:
        own, average, k = F.col(f"{side}_rtg"), F.col(f"league_{side}_rtg"), F.col(f"k_{side}")
        weight = F.when(k.isNotNull() & (F.col("poss") > 0), F.col("poss") / (F.col("poss") + k)).otherwise(0.0)
        value = weight * own + (1 - weight) * average
        # Rounding may not carry it past either end.
        between = F.greatest(F.least(own, average), F.least(F.greatest(own, average), value))
        return F.when(value.isNotNull(), between).alias(f"shrunk_{side}_rtg")

    return rows.select(*stint_ratings.select(
        "season", "stint_id", "athlete_id", "team_id", "poss", "off_rtg", "def_rtg").columns,
        "k_off", "k_def", shrunk("off"), shrunk("def"))


def rating_outliers(shrunk: DataFrame) -> DataFrame:
    """How unusual each stint's pair of shrunk ratings is for its season, most unusual first.

    ``off_z`` and ``def_z`` count median absolute deviations from the median, ``distance``
    is the Mahalanobis distance of the pair. They are null where the season has no spread
    to measure by. Nothing is removed.
    """
    x, y = F.col("shrunk_off_rtg"), F.col("shrunk_def_rtg")
    rows = shrunk.where(x.isNotNull() & y.isNotNull())
    facts = rows.groupBy("season").agg(
        F.median(x).alias("off_median"), F.median(y).alias("def_median"), F.avg(x).alias("off_mean"), F.avg(y).alias("def_mean"),
        F.var_samp(x).alias("xx"), F.var_samp(y).alias("yy"), F.covar_samp(x, y).alias("xy"),
    )
    rows = rows.join(facts, "season")
    spread = rows.groupBy("season").agg(
        F.median(F.abs(x - F.col("off_median"))).alias("off_mad"), F.median(F.abs(y - F.col("def_median"))).alias("def_mad"))
    rows = rows.join(spread, "season")

    def z(side: str) -> Column:
        away = F.col(f"shrunk_{side}_rtg") - F.col(f"{side}_median")
        return F.when(F.col(f"{side}_mad") > 0, away / F.col(f"{side}_mad")).alias(f"{side}_z")

    xx, yy, xy = F.col("xx"), F.col("yy"), F.col("xy")
    dx, dy, det = x - F.col("off_mean"), y - F.col("def_mean"), xx * yy - xy * xy
    squared = (yy * dx * dx - 2 * xy * dx * dy + xx * dy * dy) / det
    distance = F.when(det > SINGULAR * xx * yy, F.sqrt(F.greatest(squared, F.lit(0.0))))
    rank = F.row_number().over(Window.partitionBy("season").orderBy(F.desc_nulls_last("distance"), "stint_id"))
    return rows.withColumn("distance", distance).select(
        "season", "stint_id", "athlete_id", "team_id", z("off"), z("def"), "distance", rank.cast("long").alias("rank"))
