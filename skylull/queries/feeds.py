"""Data quality, maintenance and reconciliation queries for the tracked and filed feeds."""

from pyspark.sql import Column, DataFrame, SparkSession

from skylull.analyses import quality, reconciliation
from skylull.analyses.register import build_flight_register
from skylull.functions.paths import file_name
from skylull.plans import incremental, intake
from skylull.sources.inputs import Inputs
from skylull.sources.scratch import scratch_path
from skylull.sources.tables import write_parquet


def scope_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by each scope rule, per feed."""
    inputs = Inputs.in_folder(spark, data_dir)
    return quality.summarize_scope_outcomes(
        inputs.tracked(), inputs.filed(), inputs.scope()
    )


def tracked_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of each tracked file.

    Covers missing codes, invalid timestamps, anomalous durations, late rows and duplicates.
    """
    return quality.profile_deliveries(Inputs.in_folder(spark, data_dir).raw_tracked())


def unknown_aircraft_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft types in the feeds that have no seat count, to help complete the lookup."""
    inputs = Inputs.in_folder(spark, data_dir)
    return quality.find_types_without_seats(
        inputs.tracked(), inputs.filed(), inputs.aircraft()
    )


def quarantine_filed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filed rows that fail validation, with their rejection reasons."""
    raw = Inputs.in_folder(spark, data_dir).raw_filed()
    rejected = intake.quarantine_filed(raw, scratch_path(spark, "intake")).rejected
    return rejected.select("flight_id", "source_path", "reasons")


def dedupe_tracked_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated tracked rows, each with its first source file and occurrence count."""
    raw = Inputs.in_folder(spark, data_dir).raw_tracked()
    return intake.store_distinct_tracked(raw, scratch_path(spark, "distinct"))


def filed_correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each filed flight, with its successor and the columns it changed."""
    raw = Inputs.in_folder(spark, data_dir).raw_filed()
    return intake.store_correction_history(raw, scratch_path(spark, "history"))


def upsert_filed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later deliveries into an initial load and return the current filed flights."""
    raw = Inputs.in_folder(spark, data_dir).raw_filed()
    in_initial_load = _is_delivered_before("Flights_2021")
    table = incremental.CurrentFiledFlights(spark, scratch_path(spark, "current"))
    table.merge(raw.where(in_initial_load))
    table.merge(raw.where(~in_initial_load))
    return table.read()


def incremental_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two overlapping loads into the cleaned tracked table and return per-file statistics."""
    inputs = Inputs.in_folder(spark, data_dir)
    raw = inputs.raw_tracked()
    scope = inputs.scope()
    lockdowns = inputs.lockdowns()
    in_initial_load = _is_delivered_before("flightlist_2021")
    table = incremental.CleanTrackedFlights(spark, scratch_path(spark, "clean"))
    table.load(raw.where(in_initial_load), scope, lockdowns)
    table.load(raw, scope, lockdowns)
    return table.loaded_files()


def merge_late_rows_into_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly route counts after merging in late-arriving rows."""
    tracked = Inputs.in_folder(spark, data_dir).tracked()
    route_counts = incremental.MonthlyRouteCounts(spark, scratch_path(spark, "counts"))
    route_counts.merge_timely_rows(tracked)
    route_counts.merge_late_rows(tracked)
    return route_counts.read()


def airport_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of airports with their coordinates, country and traffic."""
    inputs = Inputs.in_folder(spark, data_dir)
    airports = reconciliation.airports(inputs.filed(), inputs.regions())
    return write_parquet(airports, scratch_path(spark, "airports"))


def match_tracked_to_filed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each filed flight to the nearest tracked flight of the same aircraft."""
    inputs = Inputs.in_folder(spark, data_dir)
    return reconciliation.match_nearest_sightings(
        inputs.current_filed(), inputs.tracked()
    )


def unified_flight_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of all flights in either feed, pairing matching tracked and filed records."""
    inputs = Inputs.in_folder(spark, data_dir)
    register = build_flight_register(inputs.tracked(), inputs.current_filed())
    return write_parquet(register, scratch_path(spark, "register"))


def feed_coverage_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feeds' flight counts per route and year to reveal coverage gaps."""
    inputs = Inputs.in_folder(spark, data_dir)
    return reconciliation.compute_feed_coverage(
        inputs.tracked(), inputs.current_filed()
    )


def fill_missing_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing origins and destinations from the aircraft's previous and next flights."""
    return reconciliation.impute_missing_airports(
        Inputs.in_folder(spark, data_dir).tracked()
    )


def _is_delivered_before(name: str) -> Column:
    """Return a predicate for the initial load: rows whose file name sorts before ``name``."""
    return file_name("source_path") < name
