"""Queries on traffic decline and recovery by country, airport, route and market segment."""

from pyspark.sql import DataFrame, SparkSession

from skylull.analyses import markets, trends
from skylull.sources.inputs import Inputs
from skylull.sources.scratch import scratch_path
from skylull.sources.tables import write_csv


def dashboard_traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a cube of flight counts and mean durations as a single CSV for a dashboard."""
    inputs = Inputs.in_folder(spark, data_dir)
    cube = markets.build_traffic_cube(
        inputs.tracked(), inputs.scope(), inputs.lockdowns()
    )
    return write_csv(cube, scratch_path(spark, "cube"), single_file=True)


def lockdown_daily_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flights per day to each country in each lockdown with the non-lockdown rate."""
    inputs = Inputs.in_folder(spark, data_dir)
    return markets.compute_lockdown_daily_rates(
        inputs.tracked(), inputs.scope(), inputs.lockdowns()
    )


def lockdown_traffic_vs_base_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flight counts and durations per country and lockdown with the same dates in 2019."""
    inputs = Inputs.in_folder(spark, data_dir)
    return markets.compare_lockdowns_to_base_year(
        inputs.tracked(), inputs.scope(), inputs.lockdowns()
    )


def seat_capacity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly flights, seats and airports served per destination country."""
    inputs = Inputs.in_folder(spark, data_dir)
    return markets.compute_seat_capacity(inputs.tracked(), inputs.scope())


def top_destinations_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten destinations by flight count per in-scope origin and pandemic phase."""
    inputs = Inputs.in_folder(spark, data_dir)
    return markets.get_top_destinations(inputs.tracked(), inputs.scope())


def market_segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market segment's monthly share of flights and year-on-year traffic ratio."""
    return markets.compute_segment_shares(
        Inputs.in_folder(spark, data_dir).current_filed()
    )


def traffic_recovery_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each airport's monthly departures for 2020 to 2022 against the same month of 2019."""
    return trends.compute_recovery_index(Inputs.in_folder(spark, data_dir).tracked())


def daily_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily departures per airport with a 7-day mean and a lockdown flag."""
    inputs = Inputs.in_folder(spark, data_dir)
    return trends.compute_daily_trend(inputs.tracked(), inputs.lockdowns())


def traffic_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the two largest change points in each airport's monthly traffic."""
    return trends.detect_change_points(Inputs.in_folder(spark, data_dir).tracked())


def route_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify routes as kept, resumed, dropped, new or temporary across the COVID period."""
    return trends.classify_route_status(Inputs.in_folder(spark, data_dir).tracked())


def route_service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each route's longest service gap and its overlap with lockdowns."""
    inputs = Inputs.in_folder(spark, data_dir)
    return trends.find_longest_service_gaps(inputs.tracked(), inputs.lockdowns())


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter routes by estimated share of each year's flights."""
    return trends.find_busiest_routes(Inputs.in_folder(spark, data_dir).tracked())


def approx_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft departing each airport, per month and year."""
    return trends.estimate_active_aircraft(Inputs.in_folder(spark, data_dir).tracked())
