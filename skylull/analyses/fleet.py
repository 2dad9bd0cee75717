"""Aircraft utilisation reports: fleet mix, ground time and airborne time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    min_by,
    shiftright,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_date,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from skylull.functions.codes import ROUTE
from skylull.functions.shares import share_of_total
from skylull.functions.times import DAY_SECONDS
from skylull.operators.graphs import find_chain_roots
from skylull.operators.reshaping import explode_variants
from skylull.operators.selection import (
    select_dated_sightings,
    filter_without_pushdown,
    filter_not_null,
)
from skylull.operators.timelines import (
    explode_time_buckets,
    time_bucket,
    with_adjacent_rows,
)
from skylull.operators.versions import get_first_per_key
from skylull.sources.scratch import materialize_with_metrics
from skylull.study import DEFAULT_STUDY, Study


def compute_fleet_mix(
    tracked: DataFrame, aircraft: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute flights, share, distinct aircraft and aircraft-days per phase and known type."""
    aircraft_types = aircraft.withColumnRenamed("code", "typecode")
    matched_flights = tracked.join(aircraft_types, "typecode", "left_semi").select(
        "typecode", "icao24", "firstseen"
    )
    # Encode each aircraft's active days as 64-day bitmasks to reduce the number of shuffled rows.
    day_bitmasks = (
        filter_not_null(matched_flights, "firstseen")
        .withColumn("day", unix_date(to_date("firstseen")))
        .groupBy(
            study.covid.phase("firstseen").alias("phase"),
            "typecode",
            "icao24",
            shiftright("day", 6),
        )
        .agg(
            count("*").alias("flights"),
            expr("bit_or(shiftleft(1L, day & 63))").alias("days"),
        )
    )
    active_days = when(col("icao24").isNotNull(), bit_count("days")).otherwise(0)
    usage = day_bitmasks.groupBy("phase", "typecode").agg(
        F.sum("flights").alias("flights"),
        count_distinct("icao24").alias("aircraft"),
        F.sum(active_days).alias("aircraft_days"),
    )
    return usage.join(aircraft_types, "typecode").select(
        "phase",
        "typecode",
        "model",
        "passengers",
        "flights",
        share_of_total("flights", "phase").alias("share"),
        "aircraft",
        "aircraft_days",
    )


def turnarounds(
    current_flights: DataFrame,
    study: Study = DEFAULT_STUDY,
    max_ground_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Aggregate ground times between an aircraft's consecutive flights by airport and phase."""
    return (
        _find_onward_flights(current_flights, isnotnull("origin"))
        .where(col("ground_seconds").between(1, max_ground_seconds))
        .withColumn("departure", timestamp_seconds("second"))
        .groupBy(
            col("origin").alias("airport"),
            study.covid.phase("departure").alias("phase"),
        )
        .agg(
            count("*").alias("turnarounds"),
            avg("ground_seconds").alias("avg_ground_seconds"),
            F.min("ground_seconds").alias("min_ground_seconds"),
        )
    )


def trace_propagated_delays(
    current_flights: DataFrame,
    study: Study = DEFAULT_STUDY,
    max_ground_seconds: int = 10_800,
) -> DataFrame:
    """Trace each late departure that follows the aircraft's late arrival to its root flight."""
    is_late_departure = col("delay_departure") > study.late_after
    edges = (
        _find_onward_flights(
            current_flights, is_late_departure, "delay_departure", "delay_arrival"
        )
        .where(col("ground_seconds").between(0, max_ground_seconds))
        .where(col("previous.delay_arrival") > study.late_after)
        .select(
            col("flight_id").alias("node"),
            col("previous.flight_id").alias("parent"),
            "delay_departure",
        )
    )
    return find_chain_roots(edges).select(
        col("node").alias("flight_id"),
        col("root").alias("root_flight_id"),
        "depth",
        "delay_departure",
    )


def find_groundings(tracked: DataFrame, min_idle_days: int = 90) -> DataFrame:
    """Find each aircraft's long idle periods, with its last known airport and return date.

    An open-ended period runs through the last day on which any aircraft was seen.
    """
    sightings = select_dated_sightings(tracked, "destination").withColumn(
        "day", to_date("firstseen")
    )
    last_daily_sightings = get_first_per_key(
        sightings, ["icao24", "day"], desc("firstseen"), asc_nulls_last("destination")
    )
    gaps = last_daily_sightings.select(
        "icao24",
        col("day").alias("last_active"),
        lead("day").over(Window.partitionBy("icao24").orderBy("day")).alias("returned"),
        col("destination").alias("parked_at"),
    )
    gap_days = datediff("returned", "last_active") - 1
    candidates, last_day = materialize_with_metrics(
        gaps.where(col("returned").isNull() | (gap_days >= min_idle_days)),
        F.max(unix_date("last_active")),
    )
    idle_days = coalesce(gap_days, lit(last_day) - unix_date("last_active"))
    return candidates.select(
        "icao24", "last_active", "returned", idle_days.alias("idle_days"), "parked_at"
    ).where(col("idle_days") >= min_idle_days)


def peak_airborne(tracked: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute the daily peak count of distinct airborne flights and when it was first reached.

    Runs a sweep line over take-offs and landings within each hour, then combines each day's 24
    hourly results. Days are independent because a flight that is airborne at midnight counts as a
    new take-off at that time.
    """
    flights = filter_without_pushdown(
        tracked.select("icao24", "firstseen", "lastseen", "duration"),
        col("duration").between(1, study.duration_cap - 1),
    ).distinct()
    last_airborne_time = timestamp_micros(unix_micros("lastseen") - 1)
    day_buckets = explode_time_buckets(
        unix_seconds("firstseen"), unix_seconds(last_airborne_time)
    )
    day_start = timestamp_seconds(col("slice") * DAY_SECONDS)
    flight_events = explode_variants(
        {"peak_time": greatest("firstseen", day_start), "change": lit(1)},
        {"peak_time": col("lastseen"), "change": lit(-1)},
    )
    epoch_seconds = unix_seconds("peak_time")
    deltas = (
        flights.withColumn("slice", day_buckets)
        .select("slice", flight_events)
        .where(time_bucket(epoch_seconds) == col("slice"))
        .groupBy("slice", time_bucket(epoch_seconds, 3600).alias("hour"), "peak_time")
        .agg(F.sum("change").alias("change"))
    )

    hour_window = Window.partitionBy("slice", "hour").orderBy("peak_time")
    hourly_stats = (
        deltas.withColumn("rise", F.sum("change").over(hour_window))
        .groupBy("slice", "hour")
        .agg(
            F.sum("change").alias("net"), *_build_peak_aggregations(col("rise"), "rise")
        )
    )
    airborne_at_hour_start = F.sum("net").over(
        Window.partitionBy("slice").orderBy("hour")
    ) - col("net")
    return (
        hourly_stats.withColumn("airborne", airborne_at_hour_start + col("rise"))
        .groupBy("slice")
        .agg(*_build_peak_aggregations(col("airborne"), "peak_airborne"))
        .select(to_date("peak_time").alias("day"), "peak_airborne", "peak_time")
    )


def _build_peak_aggregations(value: Column, output_col: str) -> list[Column]:
    first_peak_time = min_by("peak_time", struct(-value, "peak_time"))
    return [F.max(value).alias(output_col), first_peak_time.alias("peak_time")]


def _find_onward_flights(
    current_flights: DataFrame, condition: Column, *extra_cols: str
) -> DataFrame:
    """Return flights matching ``condition`` that depart from the ``previous`` flight's destination.

    Adds ``ground_seconds``, the time between the two flights.
    """
    flights = current_flights.select(
        "registration",
        unix_seconds("actual_departure").alias("second"),
        "flight_id",
        *ROUTE,
        unix_seconds("actual_arrival").alias("arrived"),
        *extra_cols,
    ).dropna(subset=["registration", "second"])
    return (
        with_adjacent_rows(flights, "registration", "flight_id", condition)
        .where(col("origin") == col("previous.destination"))
        .withColumn("ground_seconds", col("second") - col("previous.arrived"))
    )
