"""Append-only streaming jobs that clean flights, deduplicate them, or match them across feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, every, lit, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from skylull.functions.codes import ROUTE
from skylull.functions.times import (
    parse_filed_time,
    parse_tracked_time,
    seconds_between,
)
from skylull.operators.calendar import Calendar
from skylull.operators.cleaning import CLEAN_TRACKED_SCHEMA, clean_tracked
from skylull.operators.parsing import parse_tracked
from skylull.operators.reshaping import stack
from skylull.operators.scope import ScopeFilter
from skylull.operators.selection import select_dated_sightings, filter_not_null
from skylull.operators.timelines import explode_time_buckets, time_bucket
from skylull.operators.versions import get_first_per_key
from skylull.sources.batches import DAYS_PER_PARTITION, AppendTable, Batch, Ranges
from skylull.sources.scratch import cached
from skylull.streaming.job import MergingJob, StreamJob


class CleanFlights(StreamJob):
    """Clean and label tracked flights, and append them to the ``clean`` table."""

    reads = {"tracked": (*ROUTE, "typecode", "firstseen", "lastseen", "source_path")}

    def __init__(
        self, spark: SparkSession, folder: str, scope: ScopeFilter, lockdowns: Calendar
    ) -> None:
        super().__init__(spark, folder)
        self._scope = scope
        self._lockdowns = lockdowns
        self._table = f"{folder}/clean"

    def read(self) -> DataFrame:
        return self.spark.read.schema(CLEAN_TRACKED_SCHEMA).parquet(self._table)

    def _writer(self, raw_tracked: DataFrame) -> DataStreamWriter:
        cleaned = clean_tracked(raw_tracked, self._scope, self._lockdowns)
        return cleaned.writeStream.format("parquet").option("path", self._table)


class DistinctFlights(MergingJob):
    """Deduplicate tracked flights on ``icao24`` and ``firstseen``, appending only new ones."""

    _KEY = ["icao24", "firstseen"]
    _VALUES = (*ROUTE, "typecode", "lastseen")

    reads = {"tracked": (*_KEY, *_VALUES)}

    def __init__(
        self, spark: SparkSession, folder: str, partition_days: int = DAYS_PER_PARTITION
    ) -> None:
        super().__init__(spark, folder)
        self._flights = AppendTable(
            self.batches,
            "flights",
            "icao24 string, firstseen timestamp, origin string, destination string, "
            "typecode string, lastseen timestamp",
            ranges=Ranges.of_days("firstseen", partition_days),
        )

    def read(self) -> DataFrame:
        return self._flights.read()

    def _updates(self, raw_tracked: DataFrame) -> DataFrame:
        return parse_tracked(raw_tracked)

    def _merge(self, batch_df: DataFrame, batch: Batch) -> None:
        flights = select_dated_sightings(batch_df, *self._VALUES)
        deduplicated = get_first_per_key(
            flights, self._KEY, *map(asc_nulls_last, self._VALUES)
        )
        with cached(deduplicated) as incoming:
            existing = self._flights.read(self._flights.ranges.touched_by(incoming))
            self._flights.append(incoming.join(existing, self._KEY, "anti"), batch)


class MatchedFlights(MergingJob):
    """Match filed departures to sightings of the same aircraft, regardless of ingestion order."""

    _PAIR = ("flight_id", "actual_departure", "firstseen")

    reads = {
        "filed": ("flight_id", "ac_registration", "actual_off_block_time"),
        "tracked": ("registration", "firstseen"),
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance_seconds: int = 1800,
        partition_days: int = DAYS_PER_PARTITION,
    ) -> None:
        super().__init__(spark, folder)
        self._reach = tolerance_seconds
        self._slice_seconds = 2 * tolerance_seconds + 1
        self._events = AppendTable(
            self.batches,
            "events",
            "registration string, time timestamp, is_filed boolean, flight_id bigint",
            ranges=Ranges.of_days("time", partition_days),
        )
        self._pairs = AppendTable(
            self.batches,
            "pairs",
            "flight_id bigint, actual_departure timestamp, firstseen timestamp",
        )

    def read(self) -> DataFrame:
        gap = seconds_between("actual_departure", "firstseen")
        return self._pairs.read().withColumn("gap_seconds", gap)

    def _updates(self, raw_filed: DataFrame, raw_tracked: DataFrame) -> DataFrame:
        departures = raw_filed.select(
            col("ac_registration").alias("registration"),
            parse_filed_time("actual_off_block_time").alias("time"),
            lit(True).alias("is_filed"),
            "flight_id",
        )
        sightings = raw_tracked.select(
            "registration",
            parse_tracked_time("firstseen").alias("time"),
            lit(False).alias("is_filed"),
        )
        return filter_not_null(stack([departures, sightings]), "registration", "time")

    def _merge(self, batch_df: DataFrame, batch: Batch) -> None:
        self._events.append(batch_df.distinct(), batch)
        incoming = self._events.appended_in(batch)
        existing = self._events.read(
            self._events.ranges.touched_by(incoming, self._reach, self._reach)
        )
        events = stack(
            [
                incoming.withColumn("is_new", lit(True)),
                existing.withColumn("is_new", lit(False)),
            ]
        )
        self._pairs.append(self._new_pairs(events), batch)

    def _new_pairs(self, events: DataFrame) -> DataFrame:
        """Return the pairs not already emitted by an earlier batch.

        Pairs can far outnumber events, so events are deduplicated before the join and pairs are
        written without a shuffle. Only departures filed under multiple registrations can produce
        duplicate pairs, so only their pairs are deduplicated after the join.
        """
        departures = self._departures(events)
        sightings = self._sightings(events)
        within_tolerance = (
            F.abs(seconds_between("actual_departure", "firstseen")) <= self._reach
        )
        unique_pairs, possible_duplicates = (
            departures.where(condition)
            .join(sightings, ["registration", "slice"])
            .where(within_tolerance)
            .selectExpr(*self._PAIR, "new_departure OR new_sighting AS is_new")
            for condition in ("registrations = 1", "registrations > 1")
        )
        deduplicated = possible_duplicates.groupBy(*self._PAIR).agg(
            every("is_new").alias("is_new")
        )
        return unique_pairs.unionByName(deduplicated).where("is_new")

    def _departures(self, events: DataFrame) -> DataFrame:
        """Return distinct departures, exploded to every time bucket within the match tolerance."""
        epoch_seconds = unix_seconds("actual_departure")
        buckets = explode_time_buckets(
            epoch_seconds - self._reach,
            epoch_seconds + self._reach,
            self._slice_seconds,
        )
        departure_window = Window.partitionBy("flight_id", "actual_departure")
        return (
            events.where("is_filed")
            .groupBy("flight_id", col("time").alias("actual_departure"), "registration")
            .agg(every("is_new").alias("new_departure"))
            .withColumn("registrations", count("*").over(departure_window))
            .withColumn("slice", buckets)
        )

    def _sightings(self, events: DataFrame) -> DataFrame:
        """Return distinct sightings, bucketed by time to reduce join skew from busy aircraft."""
        return (
            events.where(~col("is_filed"))
            .withColumn("slice", time_bucket(unix_seconds("time"), self._slice_seconds))
            .groupBy("registration", "slice", col("time").alias("firstseen"))
            .agg(every("is_new").alias("new_sighting"))
        )
