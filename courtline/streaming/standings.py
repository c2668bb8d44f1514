"""League standings that stay up to date while team box lines arrive.

Lines come as a stream, in any order and split into any deliveries. A line that was
delivered before counts nothing, however much later its copy arrives, so the stream keeps a
32-byte digest of every line it has counted. That state grows with the lines; it lies in
RocksDB on the executors and in the checkpoint folder.

Each micro-batch adds the new lines' wins, losses and points to the totals of the batch
before it, and writes one small table of totals per batch. A batch that is repeated after a
stop starts from the same state and the same earlier totals and replaces its own table, so
no line is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courtline.functions.columns import with_line_digest
from courtline.operators.cleaning import counting_team_lines
from courtline.sources.scans import typed

TOTALS = "standings"
CHECKPOINT = "standings_checkpoint"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

TOTALS_SCHEMA = (
    "season long, team_id long, games long, wins long, losses long, "
    "points_for long, points_against long, last_game date"
)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """The setting holds while a query starts, which copies it; the session gets its own back."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def new_lines(spark: SparkSession, lines: DataFrame, schedules: DataFrame | None) -> DataFrame:
    """Each counting team line of the stream once, with what standings need of it."""
    kept = with_line_digest(counting_team_lines(spark, lines, schedules))
    once = kept.select(
        "season", "game_id", "team_id", "line_digest", typed(kept, "game_date", T.DateType()),
        typed(kept, "team_score", T.LongType()), typed(kept, "opponent_team_score", T.LongType()),
    )
    return once.dropDuplicates(["season", "game_id", "team_id", "line_digest"])


def team_results(lines: DataFrame) -> DataFrame:
    """Games, wins, losses and points of these lines per season and team."""
    own, other = F.col("team_score"), F.col("opponent_team_score")
    return lines.groupBy("season", "team_id").agg(
        F.count("*").alias("games"), F.count_if(own > other).alias("wins"), F.count_if(own < other).alias("losses"),
        F.coalesce(F.sum(own), F.lit(0)).alias("points_for"), F.coalesce(F.sum(other), F.lit(0)).alias("points_against"),
        F.max("game_date").alias("last_game"),
    )


def _added(totals: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("games", "wins", "losses", "points_for", "points_against")]
    return totals.groupBy("season", "team_id").agg(*sums, F.max("last_game").alias("last_game"))


def _totals_until(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """The totals of the last batch written, or of the last one before ``batch``."""
    try:
        written = spark.read.schema(f"{TOTALS_SCHEMA}, batch long").parquet(f"{root}/{TOTALS}")
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return spark.createDataFrame([], TOTALS_SCHEMA)
    if batch is not None:
        written = written.where(F.col("batch") < batch)
    last = written.agg(F.max("batch")).first()[0]
    return written.where(F.col("batch") == (-1 if last is None else last)).drop("batch")


def write_totals(new: DataFrame, batch: int, root: str) -> None:
    """Add the new lines of one batch to the totals before it, as one small file."""
    totals = _added(_totals_until(new.sparkSession, root, batch).unionByName(team_results(new)))
    # A shuffle, as coalesce(1) would also run the whole aggregation in the one task that writes.
    totals.repartition(1).write.mode("overwrite").parquet(f"{root}/{TOTALS}/batch={batch}")


def follow_standings(
    spark: SparkSession, lines: DataFrame, schedules: DataFrame | None, root: str, every: str | None = None
) -> StreamingQuery:
    """Start counting the stream's team lines under ``root``, or go on where an earlier run stopped.

    Lines that wait already are counted and the query ends; with ``every``, for example
    '1 minute', it runs on and looks for new ones that often. ``lines`` has the columns
    of the raw team box.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    with _setting(spark, "spark.sql.streaming.stateStore.providerClass", ROCKSDB):
        return (
            new_lines(spark, lines, schedules).writeStream.queryName(f"standings under {root}")
            .option("checkpointLocation", f"{root}/{CHECKPOINT}").trigger(**trigger)
            .foreachBatch(lambda new, batch: write_totals(new, batch, root)).start()
        )


def standings(spark: SparkSession, root: str) -> DataFrame:
    """The standings as of the last batch counted under ``root``.

    Teams of a season are ranked by their share of wins among games won or lost, then by
    the difference of points, then by team id. Tied games and games without a score count
    as played only.
    """
    decided = F.col("wins") + F.col("losses")
    table = _totals_until(spark, root).withColumn("win_pct", F.when(decided > 0, F.col("wins") / decided))
    order = [F.desc_nulls_last("win_pct"), F.desc(F.col("points_for") - F.col("points_against")), "team_id"]
    return table.select(
        "season", "team_id", "games", "wins", "losses", "win_pct", "points_for", "points_against", "last_game",
        F.row_number().over(Window.partitionBy("season").orderBy(*order)).cast("long").alias("rank"),
    )
