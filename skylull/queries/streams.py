"""Queries that replay the stored feeds through the streaming jobs in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from skylull.sources.inputs import Inputs
from skylull.sources.scratch import scratch_path
from skylull.streaming.aircraft import Duties, LastSeen
from skylull.streaming.delays import MeanDelays
from skylull.streaming.deliveries import replay
from skylull.streaming.flights import CleanFlights, DistinctFlights, MatchedFlights
from skylull.streaming.traffic import RouteMonths, WeeklyDepartures


def stream_clean_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tracked flights and append them to the output table as files arrive."""
    inputs = Inputs.in_folder(spark, data_dir)
    job = CleanFlights(
        spark, scratch_path(spark, "stream"), inputs.scope(), inputs.lockdowns()
    )
    return replay(job, inputs)


def stream_dedupe_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tracked flights, regardless of how late the duplicates arrive."""
    inputs = Inputs.in_folder(spark, data_dir)
    return replay(DistinctFlights(spark, scratch_path(spark, "stream")), inputs)


def stream_route_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly flight counts and mean durations per route as files arrive."""
    inputs = Inputs.in_folder(spark, data_dir)
    return replay(RouteMonths(spark, scratch_path(spark, "stream")), inputs)


def stream_weekly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departures and seats per airport over a 7-day sliding window as files arrive."""
    inputs = Inputs.in_folder(spark, data_dir)
    job = WeeklyDepartures(spark, scratch_path(spark, "stream"), inputs.aircraft())
    return replay(job, inputs)


def stream_aircraft_duties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each aircraft's flights into duty sessions, merging sessions as late data arrives."""
    inputs = Inputs.in_folder(spark, data_dir)
    return replay(Duties(spark, scratch_path(spark, "stream")), inputs)


def stream_aircraft_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each aircraft's latest flight and last known airport as files arrive."""
    inputs = Inputs.in_folder(spark, data_dir)
    return replay(LastSeen(spark, scratch_path(spark, "stream")), inputs)


def stream_delay_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update yearly mean delays per airport as flight records and corrections arrive."""
    inputs = Inputs.in_folder(spark, data_dir)
    return replay(MeanDelays(spark, scratch_path(spark, "stream")), inputs)


def stream_feed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the filed and tracked streams by aircraft, within a departure time tolerance."""
    inputs = Inputs.in_folder(spark, data_dir)
    job = MatchedFlights(spark, scratch_path(spark, "stream"))
    return replay(job, inputs)
