"""Build a unified flight register from the tracked and filed feeds.

Overlapping sightings of an aircraft are merged into a *track*. A track matches a flight plan if
they share a registration and are mutual nearest neighbours in time. Both steps use windows over
daily buckets instead of pairwise joins, so a placeholder aircraft id cannot cause partition skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from skylull.functions.codes import ROUTE
from skylull.operators.reshaping import explode_variants, stack
from skylull.operators.selection import filter_without_pushdown
from skylull.operators.timelines import (
    explode_time_buckets,
    replicate_to_time_buckets,
    time_bucket,
)
from skylull.sources.scratch import materialize
from skylull.study import DEFAULT_STUDY, Study

_TRACK = ["icao24", "start"]
_REPORTED = ("registration", *ROUTE)


def build_flight_register(
    tracked: DataFrame,
    current_filed: DataFrame,
    study: Study = DEFAULT_STUDY,
    tolerance_seconds: int = 1800,
) -> DataFrame:
    """Return one row per matched track-plan pair, unmatched track and unmatched plan.

    A plan's airports take precedence over a track's. Timestamps are truncated to seconds.
    """
    tracks = merge_overlapping_sightings(tracked, study)
    plans = materialize(
        current_filed.select(
            "flight_id",
            "registration",
            unix_seconds("actual_departure").alias("second"),
            *(col(endpoint).alias(f"filed_{endpoint}") for endpoint in ROUTE),
        )
    )
    matches = _match_mutual_nearest(tracks, plans, tolerance_seconds)
    plans = materialize(
        plans.drop("registration", "second").join(matches, "flight_id", "left")
    )
    # Union unmatched plans separately; a full outer join would needlessly shuffle and sort them.
    enriched_tracks = tracks.join(plans.where(isnotnull("icao24")), _TRACK, "left")
    return stack([enriched_tracks, plans.where(isnull("icao24"))]).select(
        "icao24",
        timestamp_seconds("start").alias("firstseen"),
        "flight_id",
        timestamp_seconds("end").alias("lastseen"),
        "sightings",
        *(
            coalesce(f"filed_{endpoint}", endpoint).alias(endpoint)
            for endpoint in ROUTE
        ),
    )


def merge_overlapping_sightings(
    tracked: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Merge overlapping sightings of valid duration into tracks, taking each attribute's mode.

    Sightings that only share a boundary are not merged. Ties for the mode go to the smallest value.
    Tracks are merged within daily partitions, and only those that cross midnight are shuffled
    again. The result is materialized for reuse.
    """
    daily_segments = _merge_within_days(
        _with_track_starts(_deduplicate_sightings(tracked, study))
    )
    # Cluster the overnight rows so that filtering for them can skip the other Parquet pages.
    daily_segments = materialize(daily_segments.sortWithinPartitions("overnight"))
    overnight = materialize(
        _merge_across_days(_forward_fill_starts(daily_segments.where("overnight")))
    )
    return stack(
        [daily_segments.where("NOT overnight").select(*overnight.columns), overnight]
    )


def _deduplicate_sightings(tracked: DataFrame, study: Study) -> DataFrame:
    intervals = tracked.where(isnotnull("icao24")).select(
        "icao24",
        unix_seconds("firstseen").alias("second"),
        unix_seconds("lastseen").alias("end"),
        *_REPORTED,
    )
    has_valid_duration = (col("end") - col("second")).between(1, study.duration_cap - 1)
    return (
        filter_without_pushdown(intervals, has_valid_duration)
        .groupBy(*intervals.columns)
        .count()
    )


def _with_track_starts(sightings: DataFrame) -> DataFrame:
    """Add the ``start`` of each sighting's track.

    Sightings are replicated to every day they span, so each day can detect track starts
    independently. Those before a day's first track start continue an earlier track and get null.
    """
    window = Window.partitionBy("icao24", "slice").orderBy("second")
    max_previous_end = F.max("end").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    track_start = when(
        col("second") >= coalesce(max_previous_end, "second"), col("second")
    )
    return (
        sightings.withColumn("slice", explode_time_buckets(col("second"), col("end")))
        .withColumn("opening", track_start)
        .where(col("slice") == time_bucket(col("second")))
        .withColumn("start", F.max("opening").over(window))
    )


def _merge_within_days(sightings: DataFrame) -> DataFrame:
    """Aggregate each single-day track into one row.

    An ``overnight`` track's modes depend on other days, so it keeps one row per day and value set.
    """
    segment_keys = ["icao24", "slice", "start"]
    for name in _REPORTED:
        value_count = F.sum("count").over(Window.partitionBy(*segment_keys, name))
        sightings = sightings.withColumn(f"{name}_votes", value_count)
    last_bucket = time_bucket(F.max("end").over(Window.partitionBy(*segment_keys)))
    return (
        sightings.withColumn(
            "overnight", isnull("start") | (last_bucket > col("slice"))
        )
        .withColumn("undecided", when(col("overnight"), struct(*_REPORTED)))
        .groupBy("overnight", *segment_keys, "undecided")
        .agg(
            F.max("end").alias("end"),
            F.sum("count").alias("sightings"),
            *(
                _weighted_mode(col(name), col(f"{name}_votes")).alias(name)
                for name in _REPORTED
            ),
        )
        .drop("undecided")
    )


def _forward_fill_starts(days: DataFrame) -> DataFrame:
    """Fill null ``start`` values with the aircraft's latest track start from earlier days."""
    window = Window.partitionBy("icao24").orderBy("slice")
    previous_start = F.max(F.max("start")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    fill_values = (
        days.groupBy("icao24", "slice")
        .agg(
            previous_start.alias("carried"), bool_or(isnull("start")).alias("continues")
        )
        .where("continues")
    )
    segments = days.join(fill_values, ["icao24", "slice"], "left")
    return segments.withColumn("start", coalesce("start", "carried"))


def _merge_across_days(segments: DataFrame) -> DataFrame:
    """Merge segments into one row per track, using partial aggregation as tracks can span years."""
    field_values = explode_variants(
        *({"field": lit(name), "value": col(name)} for name in _REPORTED)
    )
    value_counts = (
        segments.select(*_TRACK, "end", "sightings", field_values)
        .groupBy(*_TRACK, "field", "value")
        .agg(F.sum("sightings").alias("votes"), F.max("end").alias("end"))
    )

    def when_field(name: str, column: str) -> Column:
        return when(col("field") == name, col(column))

    return value_counts.groupBy(*_TRACK).agg(
        F.max("end").alias("end"),
        F.sum(when_field(_REPORTED[0], "votes")).alias("sightings"),
        *(
            _weighted_mode(when_field(name, "value"), col("votes")).alias(name)
            for name in _REPORTED
        ),
    )


def _weighted_mode(value: Column, weight: Column) -> Column:
    return F.min(when(value.isNotNull(), struct(-weight, value.alias("value"))))[
        "value"
    ]


def _match_mutual_nearest(
    tracks: DataFrame, plans: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Return ``icao24, start, flight_id`` for tracks and plans that are mutual nearest neighbours.

    Ties between plans go to the smaller flight id; ties between tracks go to the earlier start,
    then the smaller ``icao24``. Only the smallest id on each side per second can therefore match.
    """
    starts = tracks.select("registration", col("start").alias("second"), "icao24")
    events = (
        stack([starts, plans.select("registration", "second", "flight_id")])
        .dropna(subset=["registration", "second"])
        .groupBy("registration", "second")
        .agg(F.min("icao24").alias("icao24"), F.min("flight_id").alias("flight_id"))
    )
    # Add these columns after the repartition to reduce shuffle size.
    candidates = {
        "start": when(isnotnull("icao24"), col("second")),
        "plan": when(isnotnull("flight_id"), struct("flight_id", "second")),
    }
    window = Window.partitionBy("registration", "slice").orderBy("second")

    def apply_ignoring_nulls(window_expr: str) -> Column:
        return expr(f"{window_expr} IGNORE NULLS").over(window)

    def gap_to_nearest_plan(start_column: str) -> Column:
        return F.abs(col("chosen.second") - col(start_column))

    scored_plans = []
    for plan in (
        apply_ignoring_nulls("last(plan)"),
        apply_ignoring_nulls("lead(plan)"),
    ):
        gap = F.abs(plan["second"] - col("start"))
        scored_plans.append(
            when(gap <= tolerance_seconds, struct(gap, plan.alias("plan")))
        )
    # If any track is a better match for this track's nearest plan, an adjacent track is too.
    adjacent_starts = {
        "earlier": apply_ignoring_nulls("lag(start)"),
        "later": apply_ignoring_nulls("lead(start)"),
    }
    current_gap = gap_to_nearest_plan("start")
    has_better_match = (gap_to_nearest_plan("earlier") <= current_gap) | (
        gap_to_nearest_plan("later") < current_gap
    )
    return (
        replicate_to_time_buckets(events, 2 * tolerance_seconds, 2 * tolerance_seconds)
        .repartition("registration", "slice")
        .withColumns(candidates)
        .withColumns({"chosen": least(*scored_plans)["plan"], **adjacent_starts})
        .where(
            col("at_home") & isnotnull("chosen") & ~has_better_match.eqNullSafe(True)
        )
        .select(*_TRACK, "chosen.flight_id")
    )
