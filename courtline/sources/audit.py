"""Audit of the landing folder before any read.

Every expected input of every requested season is looked up at once in a
listing of the landing folder (path, modification_time, length), so a run
names all missing or truncated files together instead of failing on the
first. The listing can come from ``list_landing_folder`` or any table of
the same shape; only paths and lengths are read, never file contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.schemas import INPUT_KINDS, MIN_INPUT_BYTES


def listed_seasons(listing: DataFrame) -> DataFrame:
    """Seasons that any exactly matching file name of the listing bears."""
    name = F.element_at(F.split("path", "/"), -1)
    season = F.regexp_extract(name, rf"^(?:{'|'.join(INPUT_KINDS)})_(\d{{4}})\.parquet$", 1)
    return listing.select(season.alias("season")).where("season <> ''").select(F.col("season").cast("long")).distinct()


def source_audit(spark: SparkSession, listing: DataFrame, seasons: DataFrame,
                 min_bytes: int = MIN_INPUT_BYTES) -> DataFrame:
    """One row per requested season and input kind: missing, too_small or ok.

    A file matches when the last segment of its path is exactly
    '<kind>_<season>.parquet' (case-sensitive, any folder); ``length`` is the
    largest matching length. A file shorter than ``min_bytes`` is too small.
    """
    expected = seasons.select(
        F.col("season").cast("long").alias("season"),
        F.explode(F.array(*[F.lit(k) for k in INPUT_KINDS])).alias("kind"),
    )
    expected = expected.withColumn(
        "file_name", F.concat(F.col("kind"), F.lit("_"), F.col("season").cast("string"), F.lit(".parquet")))
    files = listing.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("length").cast("long"))
    found = files.groupBy("file_name").agg(F.max("length").alias("length"))
    audited = expected.join(found, "file_name", "left")
    status = (F.when(F.col("length").isNull(), F.lit("missing"))
              .when(F.col("length") < min_bytes, F.lit("too_small"))
              .otherwise(F.lit("ok")))
    return audited.select("season", "kind", status.alias("status"), "length")
