"""Time series analyses of traffic decline and recovery by airport and route."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    element_at,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    struct,
    to_date,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from skylull.functions.codes import ROUTE
from skylull.functions.periods import PHASES, BoundaryMode
from skylull.functions.times import months_since, year_and_month
from skylull.operators.calendar import Calendar
from skylull.operators.selection import select_dated_departures, select_dated_legs
from skylull.study import DEFAULT_STUDY, Study


def build_departure_series(
    tracked: DataFrame, step: Column, num_steps: int
) -> DataFrame:
    """Build a zero-filled ``counts`` array of departures per origin for steps 0 to ``num_steps`` - 1.

    ``step`` is an expression over ``firstseen``. Origins with no flights in range are omitted.
    """
    counts = (
        select_dated_departures(tracked)
        .select("origin", step.alias("step"))
        .where(col("step").between(0, num_steps - 1))
        .groupBy("origin", "step")
        .count()
        .groupBy("origin")
        .agg(map_from_entries(collect_list(struct("step", "count"))).alias("by_step"))
    )
    dense_counts = transform(
        sequence(lit(0), lit(num_steps - 1)),
        lambda index: coalesce(try_element_at("by_step", index), lit(0)),
    )
    return counts.select("origin", dense_counts.alias("counts"))


def compute_recovery_index(
    tracked: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Index each origin's monthly departures to the same month of the first study year (= 100).

    Months after the end of the study are null.
    """
    base_year, *later_years = study.years
    month_index = months_since(study.first_day.replace(month=1), "firstseen")
    month = col("month")
    counts_by_year = {
        year: element_at("counts", month + 12 * (year - base_year))
        for year in study.years
    }
    last_year = study.last_day.year
    counts_by_year[last_year] = when(
        month <= study.last_day.month, counts_by_year[last_year]
    )
    return (
        build_departure_series(tracked, month_index, 12 * len(study.years))
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .select(
            "origin",
            "month",
            *(count.alias(f"flights_{year}") for year, count in counts_by_year.items()),
            *(
                try_divide(100 * counts_by_year[year], counts_by_year[base_year]).alias(
                    f"index_{year}"
                )
                for year in later_years
            ),
        )
    )


def compute_daily_trend(tracked: DataFrame, lockdowns: Calendar) -> DataFrame:
    """Return zero-filled daily departures per origin, with a 7-day mean and weekly change."""
    by_day = Window.partitionBy("origin").orderBy("day")
    daily_counts = (
        select_dated_departures(tracked)
        .groupBy("origin", to_date("firstseen").alias("day"))
        .count()
        .withColumn("idle_days", datediff(lead("day").over(by_day), "day") - 1)
    )
    offset = explode(sequence(lit(0), coalesce("idle_days", lit(0))))
    dense_counts = daily_counts.withColumn("offset", offset).select(
        "origin",
        date_add("day", "offset").alias("day"),
        when(col("offset") == 0, col("count")).otherwise(0).alias("flights"),
    )
    trend = dense_counts.withColumns(
        {
            "avg_7_days": avg("flights").over(by_day.rowsBetween(-6, 0)),
            "week_change": col("flights") - lag("flights", 7).over(by_day),
        }
    )
    return lockdowns.flag(trend, "lockdown_day", "day", BoundaryMode.COVERED_DAYS)


def classify_route_status(
    tracked: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count flights per phase and label each route kept, resumed, dropped, new or temporary."""
    phase = study.covid.phase("firstseen")
    route_counts = (
        select_dated_legs(tracked)
        .groupBy(*ROUTE)
        .agg(*(count_if(phase == name).alias(f"flights_{name}") for name in PHASES))
    )
    active_before, active_during, active_after = (
        col(f"flights_{name}") > 0 for name in PHASES
    )
    status = (
        when(active_before & active_during & active_after, "kept")
        .when(active_before & active_after, "resumed")
        .when(active_before, "dropped")
        .when(active_after, "new")
        .otherwise("temporary")
    )
    return route_counts.withColumn("status", status)


def find_longest_service_gaps(tracked: DataFrame, lockdowns: Calendar) -> DataFrame:
    """Return each route's service gap count and longest gap; ties go to the earliest."""
    service_days = (
        select_dated_legs(tracked)
        .select(*ROUTE, to_date("firstseen").alias("day"))
        .distinct()
    )
    next_day = lead("day").over(Window.partitionBy(*ROUTE).orderBy("day"))
    gaps = service_days.select(
        *ROUTE,
        date_add("day", 1).alias("gap_start"),
        (datediff(next_day, "day") - 1).alias("gap_days"),
    ).where(col("gap_days") > 0)
    gap_stats = gaps.groupBy(*ROUTE).agg(
        F.count("*").alias("gaps"),
        min_by("gap_start", struct(-col("gap_days"), "gap_start")).alias("gap_start"),
        F.max("gap_days").alias("gap_days"),
    )
    gap_end = date_add("gap_start", col("gap_days") - 1)
    longest_gaps = gap_stats.select(
        *ROUTE, "gaps", "gap_start", gap_end.alias("gap_end"), "gap_days"
    )
    return lockdowns.count_covered_days(
        longest_gaps, "lockdown_days", "gap_start", "gap_end"
    )


def detect_change_points(tracked: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Fit three piecewise-constant segments to each origin's monthly departures by least squares.

    Every split is scored from prefix sums. The number of splits depends only on the study length.
    """
    num_months = study.month_count
    prefix_sums = aggregate(
        "counts",
        array(lit(0).cast("long")),
        lambda acc, count: array_append(acc, element_at(acc, -1) + count),
    )
    series = build_departure_series(
        tracked, months_since(study.first_day, "firstseen"), num_months
    ).select(
        "origin",
        prefix_sums.alias("totals"),
        aggregate("counts", lit(0.0), lambda acc, n: acc + F.pow(n, 2)).alias(
            "squares"
        ),
    )
    splits = series.withColumn(
        "first", explode(sequence(lit(1), lit(num_months - 2), lit(1)))
    ).withColumn("second", explode(sequence(col("first") + 1, lit(num_months - 1))))

    totals = col("totals")
    bounds = [lit(0), col("first"), col("second"), lit(num_months)]
    segments = [
        (totals[end] - totals[start], end - start)
        for start, end in zip(bounds, bounds[1:])
    ]
    explained_sum_squares = sum(
        flights * (flights / length) for flights, length in segments
    )
    output_columns = {
        "first_change": col("first"),
        "second_change": col("second"),
        **{
            f"level_{n}": flights / length
            for n, (flights, length) in enumerate(segments, 1)
        },
    }
    best_splits = splits.groupBy("origin").agg(
        *(
            max_by(value, explained_sum_squares).alias(name)
            for name, value in output_columns.items()
        ),
        greatest(F.min(col("squares") - explained_sum_squares), lit(0.0)).alias(
            "squared_error"
        ),
    )
    first_month = lit(study.first_day.replace(day=1))
    return best_splits.withColumns(
        {
            name: add_months(first_month, name)
            for name in ("first_change", "second_change")
        }
    )


def find_busiest_routes(tracked: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of a year's flights.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    route_counts = (
        select_dated_legs(tracked)
        .groupBy(F.year("firstseen").alias("year"), *ROUTE)
        .agg(F.count("*").alias("estimated_flights"))
    )
    yearly_totals = route_counts.groupBy("year").agg(
        F.sum("estimated_flights").alias("year_flights")
    )
    return route_counts.join(yearly_totals, "year").where(
        col("estimated_flights") >= min_share * col("year_flights")
    )


def estimate_active_aircraft(tracked: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Count flights and estimate distinct aircraft per origin and month.

    A null month marks the yearly rollup, which unions the monthly HLL sketches to avoid a rescan.
    """
    flights = select_dated_departures(
        tracked.where(col("icao24").isNotNull()), "icao24"
    )
    monthly_sketches = flights.groupBy("origin", *year_and_month("firstseen")).agg(
        F.count("*").alias("flights"),
        hll_sketch_agg(xxhash64("icao24"), sketch_bits).alias("sketch"),
    )
    keys = ["origin", "year", "month"]
    return monthly_sketches.groupingSets([keys, keys[:2]], *keys).agg(
        F.sum("flights").alias("flights"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft"),
    )
