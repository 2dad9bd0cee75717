"""Traffic study queries: cleaned tracked flights, and flight counts and durations per route."""

from pyspark.sql import DataFrame, SparkSession

from skylull.analyses.route_traffic import RouteTraffic, unpivot_reports
from skylull.operators.cleaning import clean_tracked, in_lockdown
from skylull.plans.cleaning import load_clean_tracked, store_clean_tracked
from skylull.plans.studies import run_traffic_study
from skylull.plans.traffic_reports import (
    load_duration_series,
    store_traffic_reports,
    traffic_reports,
)
from skylull.sources.inputs import Inputs
from skylull.sources.scratch import scratch_path

PREVIEW_ROWS = 10


def clean_tracked_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-scope tracked flights with duration, COVID flag and lockdown, as stored in CSV."""
    return store_clean_tracked(
        Inputs.in_folder(spark, data_dir), scratch_path(spark, "clean")
    )


def preview_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary rows of the stored cleaned table as a sanity check."""
    return load_clean_tracked(spark, _store_clean(spark, data_dir)).limit(PREVIEW_ROWS)


def lockdown_label_whole_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each in-scope flight with at most one lockdown, treating end dates as inclusive."""
    inputs = Inputs.in_folder(spark, data_dir)
    clean = clean_tracked(
        inputs.raw_tracked(), inputs.scope(), inputs.lockdowns(), whole_days=True
    )
    return clean.drop("time_difference", "filename").withColumn(
        "lockdown_period", in_lockdown()
    )


def route_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per route."""
    return _store_report(spark, data_dir, "route_flight_counts")


def origin_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights from the main airports per route and month."""
    return _store_report(spark, data_dir, "origin_monthly_counts")


def hub_monthly_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly average duration of the hub's main routes, excluding faulty tracks."""
    return _store_report(spark, data_dir, "hub_monthly_avg_duration")


def monthly_duration_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum flight duration per route and month."""
    return _store_report(spark, data_dir, "monthly_duration_extremes")


def daily_count_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum daily flight count per route and month."""
    return _store_report(spark, data_dir, "daily_count_extremes")


def monthly_count_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's quietest and busiest month."""
    return _build_route_traffic(spark, data_dir).monthly_count_extremes()


def lockdown_traffic_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lockdown and non-lockdown flights per route, for months that have both."""
    return _store_report(spark, data_dir, "lockdown_traffic_by_month")


def lockdown_traffic_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's average monthly flight count in and out of lockdown."""
    return _build_route_traffic(spark, data_dir).lockdown_flights_by_route()


def lockdown_duration_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's average flight duration in and out of lockdown."""
    return _store_report(spark, data_dir, "lockdown_duration_comparison")


def traffic_report_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all seven traffic reports and return them as one long-format table."""
    clean_path = _store_clean(spark, data_dir)
    return unpivot_reports(
        store_traffic_reports(spark, clean_path, scratch_path(spark, "reports"))
    )


def route_duration_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub's stored average durations as monthly time series in minutes, for charts."""
    output_dir = scratch_path(spark, "reports")
    traffic_reports()["hub_monthly_avg_duration"].store(
        _build_route_traffic(spark, data_dir), output_dir
    )
    return load_duration_series(spark, output_dir)


def traffic_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full traffic study and return the row count of each output."""
    return run_traffic_study(
        Inputs.in_folder(spark, data_dir), scratch_path(spark, "study")
    )


def _build_route_traffic(spark: SparkSession, data_dir: str) -> RouteTraffic:
    inputs = Inputs.in_folder(spark, data_dir)
    return RouteTraffic.of(
        clean_tracked(inputs.raw_tracked(), inputs.scope(), inputs.lockdowns())
    )


def _store_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return traffic_reports()[name].store(
        _build_route_traffic(spark, data_dir), scratch_path(spark, "reports")
    )


def _store_clean(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "clean")
    store_clean_tracked(Inputs.in_folder(spark, data_dir), path, table_format="parquet")
    return path
