"""Streaming traffic aggregates. Rows update their event-time period even if months late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when, window

from skylull.functions.codes import ROUTE
from skylull.functions.times import parse_tracked_time, year_and_month
from skylull.operators.parsing import parse_tracked
from skylull.operators.selection import select_dated_departures
from skylull.sources.batches import Batch, KeyedTable
from skylull.streaming.job import MergingJob
from skylull.study import DEFAULT_STUDY, Study


class RouteMonths(MergingJob):
    """Maintain the flight count and the mean of durations below the cap, per route and month."""

    reads = {"tracked": (*ROUTE, "firstseen", "lastseen")}

    def __init__(
        self, spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY
    ) -> None:
        super().__init__(spark, folder)
        self._study = study
        self._report = KeyedTable(
            self.batches,
            "route_months",
            "origin string, destination string, year int, month int, "
            "flights bigint, avg_time_difference double",
            key=[*ROUTE, "year", "month"],
        )

    def read(self) -> DataFrame:
        return self._report.read()

    def _updates(self, raw_tracked: DataFrame) -> DataFrame:
        tracked = parse_tracked(raw_tracked).where(col("destination").isNotNull())
        duration_below_cap = when(
            col("duration") < self._study.duration_cap, col("duration")
        )
        return (
            select_dated_departures(tracked, "destination", "duration")
            .groupBy(*ROUTE, *year_and_month("firstseen"))
            .agg(
                count("*").alias("flights"),
                avg(duration_below_cap).alias("avg_time_difference"),
            )
        )

    def _merge(self, batch_df: DataFrame, batch: Batch) -> None:
        self._report.upsert(batch_df, batch)


class WeeklyDepartures(MergingJob):
    """Count departures and seats per airport in 7-day sliding windows starting each midnight."""

    reads = {"tracked": ("origin", "typecode", "firstseen")}

    def __init__(self, spark: SparkSession, folder: str, aircraft: DataFrame) -> None:
        super().__init__(spark, folder)
        self._aircraft = aircraft
        self._windows = KeyedTable(
            self.batches,
            "windows",
            "origin string, window_start timestamp, window_end timestamp, "
            "flights bigint, seats bigint",
            key=["origin", "window_start"],
        )

    def read(self) -> DataFrame:
        return self._windows.read()

    def _updates(self, raw_tracked: DataFrame) -> DataFrame:
        tracked = raw_tracked.withColumn("firstseen", parse_tracked_time("firstseen"))
        seats = coalesce("passengers", lit(0))
        return (
            select_dated_departures(tracked, "typecode")
            .join(self._aircraft, col("typecode") == col("code"), "left")
            .groupBy("origin", window("firstseen", "7 days", "1 day"))
            .agg(count("*").alias("flights"), F.sum(seats).alias("seats"))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )

    def _merge(self, batch_df: DataFrame, batch: Batch) -> None:
        self._windows.upsert(batch_df, batch)
