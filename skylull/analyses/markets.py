"""Traffic by destination country, destination and market segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    date_format,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    row_number,
    struct,
    to_date,
    try_divide,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from skylull.functions.periods import BoundaryMode
from skylull.functions.shares import share_of_total
from skylull.functions.times import year_and_month
from skylull.operators.calendar import Calendar
from skylull.operators.reshaping import stack
from skylull.operators.scope import ScopeFilter
from skylull.operators.selection import select_dated_departures, filter_without_pushdown
from skylull.sources.scratch import broadcast_if_few_rows


def build_traffic_cube(
    tracked: DataFrame, scope: ScopeFilter, lockdowns: Calendar
) -> DataFrame:
    """Build a four-dimensional cube of flight counts and the mean of durations below the cap.

    Flights are pre-aggregated at the finest grain, so the cube's 16x row expansion applies only to
    the aggregated rows.
    """
    duration_below_cap = when(
        col("duration") < scope.study.duration_cap, col("duration")
    )
    flights = select_dated_departures(scope.describe(tracked), "country", "duration")
    pre_aggregated = (
        lockdowns.flag(flights, "during_lockdown", "firstseen")
        .groupBy(
            "origin", "country", year("firstseen").alias("year"), "during_lockdown"
        )
        .agg(
            count("*").alias("flights"),
            count(duration_below_cap).alias("durations"),
            F.sum(duration_below_cap).alias("total_duration"),
        )
    )
    return pre_aggregated.cube("origin", "country", "year", "during_lockdown").agg(
        F.sum("flights").alias("flights"),
        try_divide(F.sum("total_duration"), F.sum("durations")).alias("avg_duration"),
    )


def compute_lockdown_daily_rates(
    tracked: DataFrame, scope: ScopeFilter, lockdowns: Calendar
) -> DataFrame:
    """Compare flights per day to each country in each lockdown with non-lockdown study days."""
    study = scope.study
    date_range = (study.first_day, study.last_day)
    normal_days = study.day_count - sum(
        period.days_within(*date_range) for period in lockdowns.merged()
    )

    day = col("day")
    flights = scope.describe(tracked).select(
        "country", to_date("firstseen").alias("day")
    )
    daily_counts = (
        filter_without_pushdown(flights, day.between(*date_range))
        .groupBy("country", "day")
        .count()
    )
    no_lockdown_key = -1
    country_counts = (
        lockdowns.join(daily_counts, "day", BoundaryMode.COVERED_DAYS)
        .groupBy(
            "country", coalesce("period.number", lit(no_lockdown_key)).alias("number")
        )
        .agg(F.sum("count").alias("count"))
        .groupBy("country")
        .agg(map_from_entries(collect_list(struct("number", "count"))).alias("counts"))
    )
    lockdown_count, normal_count = (
        zeroifnull(try_element_at("counts", key))
        for key in ("period.number", lit(no_lockdown_key))
    )
    clipped_end = least("period.end", date_add(lit(study.last_day), 1))
    lockdown_days = datediff(
        clipped_end, greatest("period.start", lit(study.first_day))
    )
    lockdown_rate = when(lockdown_days > 0, lockdown_count / lockdown_days)
    normal_rate = try_divide(normal_count, lit(normal_days))
    return country_counts.withColumn("period", explode(lockdowns.as_array())).select(
        col("period.name").alias("lockdown_name"),
        "country",
        lockdown_count.alias("flights"),
        lockdown_rate.alias("lockdown_per_day"),
        normal_rate.alias("normal_per_day"),
        try_divide(lockdown_rate, normal_rate).alias("ratio"),
    )


def compare_lockdowns_to_base_year(
    tracked: DataFrame, scope: ScopeFilter, lockdowns: Calendar
) -> DataFrame:
    """Compare each lockdown's flights and mean duration per country with the study's first year.

    The baseline uses the same calendar dates in that year to control for seasonality. Means include
    only durations below the cap.
    """
    study = scope.study
    duration_below_cap = when(col("duration") < study.duration_cap, col("duration"))
    daily_stats = (
        select_dated_departures(scope.describe(tracked), "country", "duration")
        .groupBy("country", to_date("firstseen").alias("day"))
        .agg(
            count("*").alias("flown"),
            count(duration_below_cap).alias("timed"),
            F.sum(duration_below_cap).alias("seconds"),
        )
        .where(col("day").between(study.first_day, study.last_day))
    )
    day = col("period_day")
    lockdown_dates = (
        lockdowns.days(tracked.sparkSession)
        .where((day < col("period.end")) & day.between(study.first_day, study.last_day))
        .select(col("period.name").alias("lockdown_name"), day.alias("day"))
    )
    base_year_date = concat(
        lit(str(study.first_day.year)), date_format("day", "-MM-dd")
    )
    baseline_dates = lockdown_dates.withColumn(
        "day", base_year_date.try_cast("date")
    ).distinct()
    comparison_dates = stack(
        [
            lockdown_dates.selectExpr("*", "true inside"),
            baseline_dates.selectExpr("*", "true base"),
        ]
    )
    agg_exprs = []
    for flag_col, prefix in (("inside", ""), ("base", "base_")):
        flight_count, duration_count, total_duration = (
            expr(f"sum(if({flag_col}, {name}, 0))")
            for name in ("flown", "timed", "seconds")
        )
        agg_exprs.append(flight_count.alias(f"{prefix}flights"))
        agg_exprs.append(
            try_divide(total_duration, duration_count).alias(f"{prefix}avg_duration")
        )
    return (
        daily_stats.join(
            broadcast_if_few_rows(
                comparison_dates, 2 * len(lockdowns) * study.day_count
            ),
            "day",
        )
        .groupBy("lockdown_name", "country")
        .agg(*agg_exprs)
        .withColumn("traffic_ratio", try_divide("flights", "base_flights"))
    )


def compute_seat_capacity(tracked: DataFrame, scope: ScopeFilter) -> DataFrame:
    """Compute monthly flights, seats, airports served and seat share per country."""
    destination_totals = (
        select_dated_departures(
            scope.describe(tracked), "country", "destination", "passengers"
        )
        .groupBy("country", *year_and_month("firstseen"), "destination")
        .agg(count("*").alias("flights"), F.sum("passengers").alias("seats"))
    )
    country_totals = destination_totals.groupBy("country", "year", "month").agg(
        F.sum("flights").alias("flights"),
        F.sum("seats").alias("seats"),
        count("*").alias("destinations"),
    )
    return country_totals.withColumn(
        "seat_share", share_of_total("seats", "year", "month")
    )


def get_top_destinations(
    tracked: DataFrame, scope: ScopeFilter, top_n: int = 10
) -> DataFrame:
    """Return each origin's busiest destinations before, during and after the COVID window."""
    phase = scope.study.covid.phase("firstseen")
    route_counts = (
        select_dated_departures(scope.keep(tracked), "destination")
        .groupBy("origin", phase.alias("phase"), "destination")
        .agg(count("*").alias("flights"))
    )
    rank_window = Window.partitionBy("origin", "phase").orderBy(
        desc("flights"), "destination"
    )
    return route_counts.select(
        "origin",
        "phase",
        row_number().over(rank_window).alias("position"),
        "destination",
        "flights",
        share_of_total("flights", "origin", "phase").alias("share"),
    ).where(col("position") <= top_n)


def compute_segment_shares(current_flights: DataFrame) -> DataFrame:
    """Compute each market segment's monthly flight count, share and year-on-year ratio."""
    monthly_counts = (
        current_flights.where(col("actual_departure").isNotNull())
        .fillna({"market_segment": "unknown"})
        .groupBy("market_segment", *year_and_month("actual_departure"))
        .agg(
            count("*").alias("flights"),
            count_if(col("icao_flight_type") == "S").alias("scheduled_flights"),
        )
    )
    prior_year_window = (
        Window.partitionBy("market_segment", "month")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return monthly_counts.withColumns(
        {
            "share": share_of_total("flights", "year", "month"),
            "year_on_year": col("flights") / F.sum("flights").over(prior_year_window),
        }
    )
