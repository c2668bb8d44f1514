"""Month-end snapshots of finished seasons, all dates in one plan.

Each date's snapshot is what the nightly job would have published then, so only games up to
that date count. Running the job once per season and month would read and clean the same
rows over and over. Here the rows are cleaned once. Then every clean row joins the dates
that include it, and a (season, date) key takes the place of the season. All operators are
keyed by season, so they rate every date at once, each behind its own quality gate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import cleaning, publish, stints
from courtline.plans.feed import Feed, season_counts
from courtline.plans.ingest import run_log_lines
from courtline.sources import sinks
from courtline.sources.scans import RawTables

RUN_FIELDS = ("season", "as_of_date", "status", "teams", "players", "stints", "qa_confidence", "qa_passed")


class MonthlyFeed(Feed):
    """A feed whose ``season`` column stands for a season as of a month's last day.

    ``runs`` tells which: it has the key as ``season``, the true season as ``of_season``,
    and ``as_of``. Schedules and the athlete dimension count whole at every date.
    """

    def __init__(self, spark: SparkSession, tables: RawTables, seasons: Iterable[int] | None = None) -> None:
        super().__init__(spark, tables, seasons, persist=True)
        self.whole = Feed(spark, tables, self.season_list, persist=True)

    def release(self) -> None:
        super().release()
        self.whole.release()

    @cached_property
    def runs(self) -> DataFrame:
        """One row per season and month, from the month of its first clean team line to that of its last."""
        days = self.whole.clean_team.groupBy(F.col("season").alias("of_season")).agg(
            F.min("game_date").alias("first"), F.max("game_date").alias("last"))
        months = F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))
        dates = days.select("of_season", F.explode(months).alias("month")).select("of_season", F.last_day("month").alias("as_of"))
        key = F.col("of_season") * 1_000_000 + F.year("as_of") * 100 + F.month("as_of")
        return self._keep(dates.select(key.alias("season"), "of_season", "as_of"), reliable=True)

    @cached_property
    def seasons(self) -> DataFrame:
        return self.runs.select("season")

    def _at_each_date(self, rows: DataFrame, day: str | None = None) -> DataFrame:
        """Rows under the key of every date of their season that includes ``day``; whole tables have none."""
        columns = rows.columns
        joined = rows.withColumnRenamed("season", "of_season").join(self.runs, "of_season")
        return (joined if day is None else joined.where(F.col(day) <= F.col("as_of"))).select(*columns)

    @cached_property
    def non_counting_games(self) -> DataFrame:
        return self._at_each_date(self.whole.non_counting_games)

    @cached_property
    def rookies(self) -> DataFrame:
        return self._at_each_date(self.whole.rookies)

    @cached_property
    def clean_player(self) -> DataFrame:
        return self._at_each_date(self.whole.clean_player, "game_date")

    @cached_property
    def line_totals(self) -> DataFrame:
        return self._keep(stints.line_totals(self.clean_player))

    @cached_property
    def player_violations(self) -> DataFrame:
        return self._at_each_date(self.whole.player_violations, "game_date")

    @cached_property
    def clean_team(self) -> DataFrame:
        return self._keep(self._at_each_date(self.whole.clean_team, "game_date"))

    @cached_property
    def player_drops(self) -> DataFrame:
        """Drops are counted once per month of the raw rows and added up to each date."""
        month = F.last_day(F.col("game_date").cast("date"))
        counts = cleaning.player_drop_counts(
            self.spark, self.tables.player_box.withColumn("month", month), self._usable_schedule,
            self.season_list, by=("season", "month"))
        dated = self._at_each_date(counts, "month")
        return dated.groupBy("season", "table_name", "reason").agg(F.sum("rows").alias("rows"))

    def dated_json(self, provider: str) -> DataFrame:
        """Each date's snapshot under its key, with the true season and date inside."""
        assembled = self.snapshot_assemble("", provider).drop("as_of_date").join(self.runs, "season")
        day = F.date_format("as_of", "yyyy-MM-dd")
        document = F.col("document").withField("meta.season", F.col("of_season")).withField("meta.as_of_date", day)
        return publish.snapshot_json(assembled.select("season", day.alias("as_of_date"), document.alias("document")))


def snapshot_backfill(spark: SparkSession, tables: RawTables, root: str, provider: str,
                      seasons: Iterable[int] | None = None) -> DataFrame:
    """Publish every month-end snapshot of these seasons under ``root``; one row per season and date.

    A row that breaks a rule fails the dates that include it, and a date that misses its
    quality gate writes nothing. Each season's latest copy is its last successful date.
    The run log gets one line per season and date, failures included.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    feed = MonthlyFeed(spark, tables, seasons)
    try:
        valid, good = F.col("valid"), F.col("passed")
        report = feed.validation_report.select(
            "season", F.col("passed").alias("valid"), "bad_player_rows", "bad_team_rows")
        verdict = feed.qa_verdict.select("season", "confidence", "passed", "errors", "warnings")
        problem = F.when(~valid, F.format_string(
            "validate: %d bad player rows, %d bad team rows", "bad_player_rows", "bad_team_rows",
        )).when(~good, F.format_string(
            "publish: quality check rejected the date (confidence %s, %d errors, %d warnings); nothing written",
            F.col("confidence").cast("string"), "errors", "warnings"))
        counts = [F.when(valid, F.col(name)).otherwise(0).cast("long").alias(name) for name in ("teams", "players", "stints")]
        result = feed._keep(
            feed.runs.join(report, "season").join(verdict, "season").join(season_counts(feed), "season").select(
                "season", "of_season", F.date_format("as_of", "yyyy-MM-dd").alias("as_of_date"), F.lit(provider).alias("provider"),
                F.when(valid & good, "success").otherwise("failed").alias("status"), problem.alias("error"), *counts,
                F.when(valid, F.col("confidence")).alias("qa_confidence"), F.when(valid, good).alias("qa_passed"),
            ), reliable=True)
        # One row per season and month reaches the driver.
        rows = sorted(result.collect(), key=lambda row: (row.of_season, row.as_of_date))
        written = [row.season for row in rows if row.status == "success"]
        if written:
            documents = feed.dated_json(provider).where(F.col("season").isin(written))
            sinks.write_dated(documents.join(feed.runs.select("season", "of_season"), "season").drop("season")
                              .withColumnRenamed("of_season", "season"), root)
            last = {row.of_season: row.as_of_date for row in rows if row.status == "success"}
            sinks.latest_snapshot(spark, spark.createDataFrame(list(last.items()), "season long, as_of_date string"), root)
        finished = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        lines = run_log_lines(feed, result, written, started, finished)
        sinks.run_log_append(spark, lines.drop("season").withColumnRenamed("of_season", "season"), root)
        plain = [(row.of_season, *(row[name] for name in RUN_FIELDS[1:])) for row in rows]
        return spark.createDataFrame(plain, "season long, as_of_date string, status string, teams long, players long, "
                                            "stints long, qa_confidence double, qa_passed boolean")
    finally:
        feed.release()
