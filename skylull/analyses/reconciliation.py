"""Reconcile the tracked and filed feeds, and impute missing airports from adjacent flights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    least,
    lit,
    struct,
    try_divide,
    unix_seconds,
    when,
    year,
)

from skylull.functions.codes import ROUTE, extract_region
from skylull.functions.geo import Position
from skylull.functions.times import DAY_SECONDS
from skylull.operators.reshaping import explode_variants, stack
from skylull.operators.selection import select_dated_sightings, filter_not_null
from skylull.operators.timelines import (
    replicate_to_time_buckets,
    time_bucket,
    with_adjacent_rows,
)


def airports(filed: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each airport with its country, traffic counts and most frequent valid position."""
    endpoints = []
    for endpoint in ROUTE:
        position = Position.of(endpoint)
        endpoints.append(
            {
                "airport": col(endpoint),
                "departs": lit(endpoint == "origin"),
                "latitude": when(position.is_valid(), position.latitude),
                "longitude": when(position.is_valid(), position.longitude),
            }
        )
    position_counts = (
        filed.select(explode_variants(*endpoints))
        .where(col("airport").isNotNull())
        .groupBy("airport", "latitude", "longitude")
        .agg(count("*").alias("mentions"), count_if("departs").alias("departures"))
    )
    sort_key = struct(-col("mentions"), "latitude", "longitude")
    totals = position_counts.groupBy("airport").agg(
        F.min(when(col("latitude").isNotNull(), sort_key)).alias("usual"),
        F.sum("departures").alias("departures"),
        F.sum(col("mentions") - col("departures")).alias("arrivals"),
    )
    return totals.join(
        regions, extract_region("airport") == col("icao"), "left"
    ).select(
        "airport",
        "country",
        "usual.latitude",
        "usual.longitude",
        "departures",
        "arrivals",
    )


def match_nearest_sightings(
    current_filed: DataFrame, tracked: DataFrame, tolerance_seconds: int = 1800
) -> DataFrame:
    """As-of join each filed departure to the same aircraft's nearest sighting within tolerance.

    Ties go to the earlier sighting, then to the one that ends first. Flights and sightings are
    unioned into one timeline, so each flight checks only two sightings, avoiding a range join.
    """
    departure_seconds = unix_seconds("actual_departure")
    # Unmatchable flights must stay in the output. Bucket them by flight id to avoid skew.
    departure_bucket = when(
        col("registration").isNotNull(), time_bucket(departure_seconds)
    )
    flights = current_filed.select(
        "flight_id",
        "registration",
        departure_seconds.alias("second"),
        coalesce(departure_bucket, "flight_id").alias("slice"),
    )
    sightings = replicate_to_time_buckets(
        _deduplicate_sightings(tracked), tolerance_seconds, tolerance_seconds
    )

    earlier, later = col("earlier"), col("later")
    earlier_gap, later_gap = (
        F.abs(unix_seconds(sighting["firstseen"]) - col("second"))
        for sighting in (earlier, later)
    )
    use_earlier = earlier_gap <= least(later_gap, lit(tolerance_seconds))
    nearest = when(use_earlier, earlier).when(later_gap <= tolerance_seconds, later)
    return (
        _with_adjacent_sightings(stack([flights, sightings]))
        .where(col("sighting").isNull())
        .select("flight_id", "second", nearest.alias("nearest"))
        .selectExpr(
            "flight_id",
            "nearest.firstseen",
            "unix_seconds(nearest.firstseen) - second AS gap_seconds",
            "nearest.duration AS tracked_duration",
        )
    )


def _deduplicate_sightings(tracked: DataFrame) -> DataFrame:
    """Keep the shortest ``sighting`` for each registration and ``firstseen`` timestamp."""
    with_registration = tracked.where(col("registration").isNotNull())
    return (
        filter_not_null(
            with_registration.select("registration", "firstseen", "duration"),
            "firstseen",
        )
        .groupBy("registration", "firstseen")
        .agg(F.min("duration").alias("duration"))
        .select(
            "registration",
            unix_seconds("firstseen").alias("second"),
            struct("firstseen", "duration").alias("sighting"),
        )
    )


def _with_adjacent_sightings(timeline: DataFrame) -> DataFrame:
    """Add the nearest sightings before (``earlier``) and at or after (``later``) each flight.

    If several sightings fall in the same second, the first is used.
    """
    window = Window.partitionBy("registration", "slice").orderBy("second", "sighting")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sighting_seconds = unix_seconds("sighting.firstseen")
    is_first_in_second = ~sighting_seconds.eqNullSafe(
        lag(sighting_seconds).over(window)
    )
    return timeline.withColumns(
        {
            "opens": is_first_in_second,
            "later": expr("lead(sighting) IGNORE NULLS").over(window),
        }
    ).withColumn(
        "earlier", expr("last(if(opens, sighting, NULL), true)").over(running_window)
    )


def compute_feed_coverage(tracked: DataFrame, current_filed: DataFrame) -> DataFrame:
    """Count each feed's distinct flights per route and year, and label which feeds have data."""
    has_airports = col("origin").isNotNull() & col("destination").isNotNull()
    tracked_flights = (
        filter_not_null(
            tracked.where(has_airports).select("icao24", *ROUTE, "firstseen"),
            "firstseen",
        )
        .distinct()
        .select(*ROUTE, year("firstseen").alias("year"), lit(True).alias("is_tracked"))
    )
    filed_flights = current_filed.select(
        *ROUTE, year("actual_departure").alias("year"), lit(False).alias("is_tracked")
    ).dropna()
    tracked_count = count_if("is_tracked")
    filed_count = count_if(~col("is_tracked"))
    coverage = (
        when(filed_count == 0, "tracked_only")
        .when(tracked_count == 0, "filed_only")
        .otherwise("both")
    )
    return (
        stack([tracked_flights, filed_flights])
        .groupBy(*ROUTE, "year")
        .agg(
            tracked_count.alias("tracked_count"),
            filed_count.alias("filed_count"),
            coverage.alias("coverage"),
            try_divide(filed_count, tracked_count).alias("filed_per_tracked"),
        )
    )


def impute_missing_airports(
    tracked: DataFrame, tolerance_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Return flights missing an airport, imputing it from the aircraft's adjacent flights."""
    flights = (
        select_dated_sightings(tracked, *ROUTE)
        .groupBy("icao24", "firstseen")
        .agg(*(F.min(endpoint).alias(endpoint) for endpoint in ROUTE))
        .withColumn("second", unix_seconds("firstseen"))
    )
    fill_values = {}
    for endpoint, neighbour, opposite_endpoint in (
        ("origin", col("previous"), "destination"),
        ("destination", col("next"), "origin"),
    ):
        within_tolerance = (
            F.abs(neighbour["second"] - col("second")) <= tolerance_seconds
        )
        fill_values[endpoint] = when(
            isnull(endpoint) & within_tolerance, neighbour[opposite_endpoint]
        )
    is_missing_airport = isnull("origin") | isnull("destination")
    return with_adjacent_rows(
        flights, "icao24", "firstseen", wanted=is_missing_airport
    ).select(
        "icao24",
        "firstseen",
        *(
            coalesce(endpoint, value).alias(endpoint)
            for endpoint, value in fill_values.items()
        ),
        *(
            value.isNotNull().alias(f"{endpoint}_filled")
            for endpoint, value in fill_values.items()
        ),
    )
