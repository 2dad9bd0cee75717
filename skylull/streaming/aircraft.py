"""Per-aircraft streaming jobs: last known location and duty periods."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, unix_seconds, when

from skylull.functions.times import DAY_SECONDS, parse_tracked_time, seconds_between
from skylull.operators.parsing import parse_tracked
from skylull.operators.reshaping import explode_variants, stack
from skylull.operators.selection import select_dated_sightings
from skylull.operators.timelines import time_bucket
from skylull.sources.batches import DAYS_PER_PARTITION, Batch, KeyedTable, Ranges
from skylull.sources.scratch import cached
from skylull.streaming.job import MergingJob
from skylull.study import DEFAULT_STUDY, Study

LONG_DUTY_SECONDS = 3 * DAY_SECONDS


class LastSeen(MergingJob):
    """Track each aircraft's flight count, first and last departure, and last known airport."""

    reads = {"tracked": ("icao24", "destination", "firstseen")}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._aircraft = KeyedTable(
            self.batches,
            "aircraft",
            "icao24 string, flights bigint, first_departure timestamp, "
            "last_departure timestamp, last_airport string",
            key=["icao24"],
        )

    def read(self) -> DataFrame:
        return self._aircraft.read()

    def _updates(self, raw_tracked: DataFrame) -> DataFrame:
        tracked = raw_tracked.withColumn("firstseen", parse_tracked_time("firstseen"))
        landing = when(
            col("destination").isNotNull(), struct("firstseen", "destination")
        )
        return (
            select_dated_sightings(tracked, "destination")
            .groupBy("icao24")
            .agg(
                count("*").alias("flights"),
                F.min("firstseen").alias("first_departure"),
                F.max("firstseen").alias("last_departure"),
                F.max(landing)["destination"].alias("last_airport"),
            )
        )

    def _merge(self, batch_df: DataFrame, batch: Batch) -> None:
        self._aircraft.upsert(batch_df, batch)


class Duties(MergingJob):
    """Sessionize each aircraft's flights into duties: departures at most ``gap_seconds`` apart.

    A late-arriving flight can bridge stored duties, in which case the merged duty replaces them.
    Flights are pre-aggregated into time buckets of ``gap_seconds``, so each aircraft has at most a
    few partial duties per day.

    Duties are partitioned by start time, and each batch reads them with a bounded lookback. The few
    duties that exceed the lookback are stored in partition 0, which every batch also reads.
    """

    reads = {"tracked": ("icao24", "firstseen", "lastseen")}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        study: Study = DEFAULT_STUDY,
        gap_seconds: int = 21_600,
        partition_days: int = DAYS_PER_PARTITION,
    ) -> None:
        super().__init__(spark, folder)
        self._study = study
        self._gap = gap_seconds
        self._duties = KeyedTable(
            self.batches,
            "duties",
            "icao24 string, first_departure timestamp, last_departure timestamp, "
            "flights bigint, airborne_seconds bigint, is_long boolean",
            key=["icao24", "first_departure", "is_long"],
            ranges=Ranges.of_days("if(is_long, NULL, first_departure)", partition_days),
        )

    def read(self) -> DataFrame:
        return self._duties.read().drop("is_long")

    def _updates(self, raw_tracked: DataFrame) -> DataFrame:
        return parse_tracked(raw_tracked)

    def _merge(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            self._pieces(select_dated_sightings(batch_df, "duration"))
        ) as incoming:
            margins = {"before": LONG_DUTY_SECONDS + self._gap, "after": 2 * self._gap}
            existing = self._duties.read(
                {0} | self._duties.ranges.touched_by(incoming, **margins)
            )
            partial_duties = stack(
                [incoming, existing.withColumn("is_new", lit(False))]
            )
            self._duties.upsert(self._changed_duties(partial_duties), batch)

    def _pieces(self, flights: DataFrame) -> DataFrame:
        duration = col("duration")
        airborne = when(
            duration.between(1, self._study.duration_cap - 1), duration
        ).otherwise(0)
        bucket = time_bucket(unix_seconds("firstseen"), self._gap).alias("slot")
        return (
            flights.groupBy("icao24", bucket)
            .agg(
                F.min("firstseen").alias("first_departure"),
                F.max("firstseen").alias("last_departure"),
                count("*").alias("flights"),
                F.sum(airborne).alias("airborne_seconds"),
            )
            .withColumns({"is_long": lit(False), "is_new": lit(True)})
            .drop("slot")
        )

    def _changed_duties(self, partial_duties: DataFrame) -> DataFrame:
        """Return upserts for duties with new flights, and tombstones for superseded duties."""
        sort_columns = ("first_departure", "is_new")
        aircraft_window = Window.partitionBy("icao24").orderBy(*sort_columns)
        previous_end = F.max("last_departure").over(
            aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        within_gap = (
            seconds_between("latest", "first_departure") <= self._gap
        ).eqNullSafe(True)
        duty_window = Window.partitionBy("icao24", "duty")
        aggregates = {
            "last_departure": F.max("last_departure"),
            "flights": F.sum("flights"),
            "airborne_seconds": F.sum("airborne_seconds"),
            "has_changed": F.max("is_new"),
        }
        starts_duty = col("opens")
        was_long = col("was_long")
        is_long = (
            seconds_between("first_departure", "last_departure") > LONG_DUTY_SECONDS
        )
        has_stale_key = ~col("is_new") & (~starts_duty | (is_long != was_long))
        changes = explode_variants(
            {"removed": lit(False), "is_long": is_long, "applies": starts_duty},
            {"removed": lit(True), "is_long": was_long, "applies": has_stale_key},
        )
        return (
            partial_duties.withColumnRenamed("is_long", "was_long")
            .withColumn("latest", previous_end)
            .withColumn("opens", ~within_gap)
            .withColumn("duty", count_if(starts_duty).over(aircraft_window))
            .withColumns(
                {name: agg.over(duty_window) for name, agg in aggregates.items()}
            )
            .select("*", changes)
            .where(col("has_changed") & col("applies"))
        )
