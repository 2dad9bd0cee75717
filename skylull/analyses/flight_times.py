"""Flight duration and distance distributions per route. Durations are in seconds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    sqrt,
    try_divide,
    var_samp,
    when,
    year,
)

from skylull.functions.codes import ROUTE, is_route
from skylull.functions.geo import Position, great_circle_nm
from skylull.operators.calendar import Calendar
from skylull.operators.quantiles import quantile, rank, build_ranked_histogram
from skylull.operators.selection import (
    select_legs_with_duration,
    filter_without_pushdown,
)
from skylull.operators.skew import join_summary_with_skew_handling
from skylull.sources.scratch import scratch_path
from skylull.sources.tables import write_parquet
from skylull.study import DEFAULT_STUDY, Study


def compute_duration_quartiles(
    tracked: DataFrame, lockdowns: Calendar, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute exact quartiles of durations below the cap, per route and lockdown flag."""
    group_keys = (*ROUTE, "during_lockdown")
    return (
        build_ranked_histogram(
            _get_legs_with_lockdown_flag(tracked, lockdowns, study),
            group_keys,
            "duration",
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("flights"),
            quantile("duration", 0.25).alias("q1_duration"),
            quantile("duration", 0.5).alias("median_duration"),
            quantile("duration", 0.75).alias("q3_duration"),
        )
    )


def run_duration_t_tests(
    tracked: DataFrame, lockdowns: Calendar, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Run Welch's t-test per route on lockdown versus non-lockdown durations below the cap."""
    agg_exprs = []
    in_lockdown = col("during_lockdown")
    for sample, in_sample in (("lockdown", in_lockdown), ("other", ~in_lockdown)):
        duration = when(in_sample, col("duration"))
        # Merging partial aggregates can leave a tiny nonzero variance when all values are equal.
        variance = when(F.min(duration) == F.max(duration), 0.0).otherwise(
            var_samp(duration)
        )
        agg_exprs += [
            count(duration).alias(f"n_{sample}"),
            avg(duration).alias(f"mean_{sample}"),
            try_divide(variance, count(duration)).alias(f"spread_{sample}"),
        ]
    route_stats = (
        _get_legs_with_lockdown_flag(tracked, lockdowns, study)
        .groupBy(*ROUTE)
        .agg(*agg_exprs)
    )

    n_lockdown = col("n_lockdown")
    n_other = col("n_other")
    squared_se_lockdown = col("spread_lockdown")
    squared_se_other = col("spread_other")
    mean_difference = col("mean_lockdown") - col("mean_other")
    squared_se = squared_se_lockdown + squared_se_other
    dof_denominator = squared_se_lockdown**2 / (
        n_lockdown - 1
    ) + squared_se_other**2 / (n_other - 1)
    return route_stats.where((n_lockdown >= 2) & (n_other >= 2)).select(
        *ROUTE,
        n_lockdown,
        n_other,
        mean_difference.alias("mean_difference"),
        sqrt(squared_se).alias("standard_error"),
        try_divide(mean_difference, sqrt(squared_se)).alias("t_statistic"),
        try_divide(squared_se**2, dof_denominator).alias("degrees_of_freedom"),
    )


def find_duration_outliers(
    tracked: DataFrame, mad_threshold: float = 5, min_flights: int = 10
) -> DataFrame:
    """Find durations over ``mad_threshold`` median absolute deviations from the route median."""
    legs = select_legs_with_duration(tracked, col("duration").isNotNull(), "icao24")
    abs_deviation = F.abs(col("duration") - col("route_median"))
    deviations = (
        build_ranked_histogram(legs, ROUTE, "duration")
        .withColumn(
            "route_median", quantile("duration", 0.5, over=Window.partitionBy(*ROUTE))
        )
        .withColumn("distance", abs_deviation)
        .where(col("group_size") >= min_flights)
    )
    route_stats = (
        rank(deviations, ROUTE, "distance")
        .groupBy(*ROUTE, "route_median")
        .agg(
            quantile("distance", 0.5).alias("route_deviation"),
            F.sum("frequency").alias("weight"),
        )
        .where(col("route_deviation") > 0)
    )
    path = scratch_path(tracked.sparkSession, "routes")
    return (
        join_summary_with_skew_handling(
            legs, write_parquet(route_stats, path), path, ROUTE
        )
        .where(abs_deviation > mad_threshold * col("route_deviation"))
        .select(
            *ROUTE, "icao24", "firstseen", "duration", "route_median", "route_deviation"
        )
    )


def compute_route_detours(filed: DataFrame) -> DataFrame:
    """Compare the mean distance flown with the great-circle distance, per route and year."""
    origin = Position.of("origin")
    destination = Position.of("destination")
    flown_nm = col("actual_distance_nm")
    is_valid = (
        (flown_nm > 0)
        & (flown_nm < float("inf"))
        & origin.is_valid()
        & destination.is_valid()
    )
    flights = filed.where(is_route() & is_valid).select(
        *ROUTE,
        year("actual_departure").alias("year"),
        great_circle_nm(origin, destination).alias("direct"),
        flown_nm,
    )
    return (
        filter_without_pushdown(flights, col("year").isNotNull() & (col("direct") >= 1))
        .groupBy(*ROUTE, "year")
        .agg(
            count("*").alias("flights"),
            avg("direct").alias("avg_direct_nm"),
            avg(flown_nm).alias("avg_flown_nm"),
            (avg(flown_nm) / avg("direct")).alias("detour_ratio"),
        )
    )


def _get_legs_with_lockdown_flag(
    tracked: DataFrame, lockdowns: Calendar, study: Study
) -> DataFrame:
    legs = select_legs_with_duration(tracked, col("duration") < study.duration_cap)
    return lockdowns.flag(legs, "during_lockdown", "firstseen")
