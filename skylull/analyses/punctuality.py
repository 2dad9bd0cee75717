"""Punctuality of filed flights by time, airport and operator. Delays are in signed seconds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    hour,
    lit,
    percentile_approx,
    pmod,
    rank,
    try_divide,
    unix_seconds,
    weekday,
    when,
    year,
    zeroifnull,
)

from skylull.functions.codes import ROUTE
from skylull.functions.times import year_and_month
from skylull.operators.quantiles import quantile, build_ranked_histogram
from skylull.operators.reshaping import explode_variants
from skylull.operators.selection import filter_not_null
from skylull.operators.timelines import replicate_to_time_buckets, rolling_sum
from skylull.study import DEFAULT_STUDY, Study


def compare_delays_to_baseline(
    clean_flights: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare monthly mean arrival delay per origin with a baseline, from the COVID start year on.

    The baseline pools the origin's flights in the same month of all years before that start year.
    """
    flights = filter_not_null(
        clean_flights.select("origin", "actual_departure", "delay_arrival"),
        "actual_departure",
        "delay_arrival",
    )
    monthly_totals = flights.groupBy("origin", *year_and_month("actual_departure")).agg(
        count("*").alias("flights"), F.sum("delay_arrival").alias("total_delay")
    )
    in_baseline = col("year") < study.covid_start.year
    month_window = Window.partitionBy("origin", "month")
    baseline_total, baseline_flights = (
        F.sum(when(in_baseline, col(name))).over(month_window)
        for name in ("total_delay", "flights")
    )
    return (
        monthly_totals.withColumn("avg_delay", col("total_delay") / col("flights"))
        .withColumn("baseline_delay", baseline_total / baseline_flights)
        .withColumn("delay_change", col("avg_delay") - col("baseline_delay"))
        .where(~in_baseline)
        .drop("total_delay")
    )


def decompose_delay_change(
    clean_flights: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Decompose each origin's change in mean arrival delay from before COVID to during it.

    ``same_route_change`` is the change on routes flown in both phases, weighted by pre-COVID flight
    count, or 0 if there are no such routes. ``route_mix_change`` is the residual, attributed to
    changes in the route mix.
    """
    flights = clean_flights.select(
        *ROUTE, study.covid.phase("actual_departure").alias("phase"), "delay_arrival"
    )
    route_stats = flights.groupBy(*ROUTE).agg(
        *(
            expr(
                f"{agg_func}(if(phase = '{phase}', delay_arrival, NULL)) AS {agg_func}_{phase}"
            )
            for phase in ("before", "during")
            for agg_func in ("count", "avg")
        )
    )

    def weighted_mean(value: Column, weight_col: str) -> Column:
        weight = when(value.isNotNull(), col(weight_col))
        return try_divide(F.sum(value * weight), F.sum(weight))

    avg_before = col("avg_before")
    avg_during = col("avg_during")
    same_route_change = zeroifnull(
        weighted_mean(avg_during - avg_before, "count_before")
    )
    return (
        route_stats.groupBy("origin")
        .agg(
            weighted_mean(avg_before, "count_before").alias("delay_before"),
            weighted_mean(avg_during, "count_during").alias("delay_during"),
            same_route_change.alias("same_route_change"),
        )
        .dropna(subset=["delay_before", "delay_during"])
        .selectExpr(
            "*", "delay_during - delay_before - same_route_change AS route_mix_change"
        )
    )


def rank_operators(
    current_flights: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank operators by on-time share within each year, with their exact median arrival delay."""
    group_keys = ("ac_operator", "year")
    flights = _select_yearly_arrival_delays(current_flights, "ac_operator")
    on_time_count = when(
        col("delay_arrival") <= study.late_after, col("frequency")
    ).otherwise(0)
    operator_stats = (
        build_ranked_histogram(flights, group_keys, "delay_arrival")
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("flights"),
            F.sum(on_time_count).alias("on_time"),
            (F.sum(on_time_count) / F.sum("frequency")).alias("on_time_share"),
            quantile("delay_arrival", 0.5).alias("median_delay"),
        )
    )
    rank_window = Window.partitionBy("year").orderBy(desc("on_time_share"))
    return operator_stats.withColumn("year_rank", rank().over(rank_window))


def compute_delay_distribution(
    filed: DataFrame, study: Study = DEFAULT_STUDY, bucket_seconds: int = 300
) -> DataFrame:
    """Build histograms of departure and arrival delays per phase, with cumulative shares."""
    phase = study.covid.phase("actual_departure")
    delays = filed.select(
        explode_variants(
            *(
                {"phase": phase, "kind": lit(kind), "delay": col(f"delay_{kind}")}
                for kind in ("departure", "arrival")
            )
        )
    ).dropna()
    bucket_start = col("delay") - pmod("delay", lit(bucket_seconds))
    buckets = delays.groupBy("phase", "kind", bucket_start.alias("bucket_start")).agg(
        count("*").alias("flights")
    )
    histogram_window = Window.partitionBy("phase", "kind")
    cumulative_count = F.sum("flights").over(histogram_window.orderBy("bucket_start"))
    return buckets.withColumn(
        "cumulative_share", cumulative_count / F.sum("flights").over(histogram_window)
    )


def compute_weekly_delay_pattern(
    filed: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate departure delays by origin, COVID flag, and filed weekday (1 = Monday) and hour."""
    departures = filed.where(col("origin").isNotNull()).select(
        "origin", "filed_departure", "actual_departure", "delay_departure"
    )
    return (
        filter_not_null(departures, "delay_departure")
        .groupBy(
            "origin",
            study.covid.contains("actual_departure").alias("is_during_covid"),
            (weekday("filed_departure") + 1).alias("weekday"),
            hour("filed_departure").alias("hour"),
        )
        .agg(
            count("*").alias("flights"),
            avg("delay_departure").alias("avg_delay_departure"),
            count_if(col("delay_departure") > study.late_after).alias("late_flights"),
        )
    )


def compute_delay_by_congestion(
    current_flights: DataFrame, half_window_seconds: int = 1800
) -> DataFrame:
    """Compute mean departure delay by origin and congestion level.

    Congestion is the number of other departures from the same origin whose filed time is within
    ``half_window_seconds`` of the flight's own.
    """
    departures = current_flights.select(
        "origin", unix_seconds("filed_departure").alias("second"), "delay_departure"
    ).dropna(subset=["origin", "second"])
    per_second_totals = departures.groupBy("origin", "second").agg(
        count("*").alias("flights"),
        count("delay_departure").alias("delays"),
        F.sum("delay_departure").alias("total_delay"),
    )
    time_window = Window.partitionBy("origin", "slice").orderBy("second")
    nearby_departures = (
        rolling_sum("flights", time_window, -half_window_seconds, half_window_seconds)
        - 1
    )
    return (
        replicate_to_time_buckets(
            per_second_totals, half_window_seconds, half_window_seconds
        )
        .withColumn("nearby_departures", nearby_departures)
        .where("at_home")
        .groupBy("origin", "nearby_departures")
        .agg(
            F.sum("flights").alias("flights"),
            try_divide(F.sum("total_delay"), F.sum("delays")).alias(
                "avg_delay_departure"
            ),
        )
    )


def estimate_delay_percentiles(
    filed: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delay per destination and year using mergeable sketches."""
    percentiles = (50, 90, 99)
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("delay_arrival", probabilities, int(1 / rank_error))
    return (
        _select_yearly_arrival_delays(filed, "destination")
        .groupBy("destination", "year")
        .agg(
            count("*").alias("flights"),
            *(
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def _select_yearly_arrival_delays(filed: DataFrame, key_col: str) -> DataFrame:
    flights = filed.where(col(key_col).isNotNull()).select(
        key_col, year("actual_departure").alias("year"), "delay_arrival"
    )
    return filter_not_null(flights, "year", "delay_arrival")
