"""Queries on flight operations: durations, distances and aircraft utilisation."""

from pyspark.sql import DataFrame, SparkSession

from skylull.analyses import fleet, flight_times
from skylull.sources.inputs import Inputs


def lockdown_duration_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact flight duration quartiles per route, during and outside lockdowns."""
    inputs = Inputs.in_folder(spark, data_dir)
    return flight_times.compute_duration_quartiles(inputs.tracked(), inputs.lockdowns())


def lockdown_duration_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test per route on flight durations during and outside lockdowns."""
    inputs = Inputs.in_folder(spark, data_dir)
    return flight_times.run_duration_t_tests(inputs.tracked(), inputs.lockdowns())


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose duration is an outlier for their route."""
    return flight_times.find_duration_outliers(
        Inputs.in_folder(spark, data_dir).tracked()
    )


def route_detour_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distance flown with great-circle distance, per route and year."""
    return flight_times.compute_route_detours(Inputs.in_folder(spark, data_dir).filed())


def fleet_mix_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft type's share of flights and utilisation per pandemic phase."""
    inputs = Inputs.in_folder(spark, data_dir)
    return fleet.compute_fleet_mix(inputs.tracked(), inputs.aircraft())


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnaround times between flights, per airport and pandemic phase."""
    return fleet.turnarounds(Inputs.in_folder(spark, data_dir).current_filed())


def aircraft_groundings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft not tracked for 90 days or more, with their last airport and any return date."""
    return fleet.find_groundings(Inputs.in_folder(spark, data_dir).tracked())


def daily_peak_airborne(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent airborne flights per day."""
    return fleet.peak_airborne(Inputs.in_folder(spark, data_dir).tracked())


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace propagated departure delays through an aircraft's earlier legs to the root flight."""
    return fleet.trace_propagated_delays(
        Inputs.in_folder(spark, data_dir).current_filed()
    )
