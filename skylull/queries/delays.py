"""Delay study queries: cleaned filed flights and their delays by time, location and operator."""

from pyspark.sql import DataFrame, SparkSession

from skylull.analyses import delay_reports, punctuality
from skylull.operators.cleaning import clean_filed
from skylull.plans.cleaning import store_clean_filed
from skylull.plans.delay_reports import store_delay_report, store_delay_reports
from skylull.plans.studies import run_delay_study
from skylull.sources.inputs import Inputs
from skylull.sources.scratch import scratch_path


def clean_filed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the study's filed flights to CSV with delays, filed duration and COVID flag."""
    return store_clean_filed(
        Inputs.in_folder(spark, data_dir), scratch_path(spark, "clean")
    )


def delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mean delays per departure airport, inside and outside the COVID window."""
    return _store_report(spark, data_dir, delay_reports.BY_ORIGIN)


def delay_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mean delays per destination, inside and outside the COVID window."""
    return _store_report(spark, data_dir, delay_reports.BY_DESTINATION)


def delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mean delays and durations per route, inside and outside the COVID window."""
    return _store_report(spark, data_dir, delay_reports.BY_ROUTE)


def delay_by_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mean delays and durations per aircraft type, split by the COVID flag."""
    return _store_report(spark, data_dir, delay_reports.BY_AIRCRAFT)


def delay_report_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eight delay reports, one file each, and return them as a single DataFrame."""
    clean_path = scratch_path(spark, "clean")
    store_clean_filed(
        Inputs.in_folder(spark, data_dir), clean_path, table_format="parquet"
    )
    return store_delay_reports(spark, clean_path, scratch_path(spark, "reports"))


def delay_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full delay study and return the row count of each output."""
    return run_delay_study(
        Inputs.in_folder(spark, data_dir), scratch_path(spark, "study")
    )


def elapsed_duration_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare true elapsed time with the reports' actual duration, per route and year."""
    return delay_reports.compute_elapsed_durations(
        _build_clean_filed(Inputs.in_folder(spark, data_dir))
    )


def delay_by_lockdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delays per departure airport, during each lockdown and outside lockdowns."""
    inputs = Inputs.in_folder(spark, data_dir)
    return delay_reports.compute_lockdown_delays(
        _build_clean_filed(inputs), inputs.lockdowns()
    )


def monthly_delay_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly arrival delays from 2020 onward with the same month's pre-COVID baseline."""
    return punctuality.compare_delays_to_baseline(
        _build_clean_filed(Inputs.in_folder(spark, data_dir))
    )


def delay_change_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each airport's change in delay into within-route and route-mix effects."""
    return punctuality.decompose_delay_change(
        _build_clean_filed(Inputs.in_folder(spark, data_dir))
    )


def operator_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank operators by on-time arrival rate within each year."""
    return punctuality.rank_operators(Inputs.in_folder(spark, data_dir).current_filed())


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of departure and arrival delays in each phase of the pandemic."""
    return punctuality.compute_delay_distribution(
        Inputs.in_folder(spark, data_dir).filed()
    )


def delay_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delays by airport, weekday and hour."""
    return punctuality.compute_weekly_delay_pattern(
        Inputs.in_folder(spark, data_dir).filed()
    )


def delay_by_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delays by the number of other departures filed within 30 minutes."""
    return punctuality.compute_delay_by_congestion(
        Inputs.in_folder(spark, data_dir).current_filed()
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of arrival delay per destination and year."""
    return punctuality.estimate_delay_percentiles(
        Inputs.in_folder(spark, data_dir).filed()
    )


def _build_clean_filed(inputs: Inputs) -> DataFrame:
    return clean_filed(inputs.raw_filed(), inputs.scope())


def _store_report(
    spark: SparkSession, data_dir: str, report: delay_reports.DelayReport
) -> DataFrame:
    clean_flights = _build_clean_filed(Inputs.in_folder(spark, data_dir))
    return store_delay_report(clean_flights, scratch_path(spark, "reports"), report)
