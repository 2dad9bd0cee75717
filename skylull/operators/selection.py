"""Filters on parsed columns that avoid re-evaluating the parsing expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from skylull.functions.codes import ROUTE, is_route


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns, blocking predicate pushdown to avoid recomputing them.

    Spark pushes a regular filter below the preceding projection and inlines the projection's
    expressions at every column reference. Timestamp parsing dominates the cost of a scan here, so
    each row goes through a single-element generator, which blocks pushdown of filters on its output.
    Filter on stored columns and select only the required columns before calling this.
    """
    return df.select(inline(array(struct(*df.columns)))).where(condition)


def filter_not_null(df: DataFrame, *column_names: str) -> DataFrame:
    """Drop rows with a null in any of the given columns, using ``filter_without_pushdown``."""
    all_not_null = lit(True)
    for name in column_names:
        all_not_null &= col(name).isNotNull()
    return filter_without_pushdown(df, all_not_null)


def select_dated_departures(tracked: DataFrame, *extra_cols: str) -> DataFrame:
    """Select non-null ``origin`` and ``firstseen``, along with any extra columns."""
    flights = tracked.where(col("origin").isNotNull()).select(
        "origin", "firstseen", *extra_cols
    )
    return filter_not_null(flights, "firstseen")


def select_dated_sightings(tracked: DataFrame, *extra_cols: str) -> DataFrame:
    """Select non-null ``icao24`` and ``firstseen``, along with any extra columns."""
    flights = tracked.where(col("icao24").isNotNull()).select(
        "icao24", "firstseen", *extra_cols
    )
    return filter_not_null(flights, "firstseen")


def select_dated_legs(tracked: DataFrame) -> DataFrame:
    """Select ``origin, destination, firstseen`` for dated flights between different airports."""
    return filter_not_null(
        tracked.where(is_route()).select(*ROUTE, "firstseen"), "firstseen"
    )


def select_legs_with_duration(
    tracked: DataFrame, duration_filter: Column, *extra_cols: str
) -> DataFrame:
    """Select the legs matching ``duration_filter``.

    Returns the columns of ``select_dated_legs``, plus ``duration`` and any extra columns.
    """
    legs = tracked.where(is_route()).select(
        *ROUTE, "firstseen", "duration", *extra_cols
    )
    return filter_without_pushdown(legs, duration_filter)
