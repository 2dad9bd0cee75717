"""Transform raw feed rows into the two cleaned tables used by the study's reports.

Cleaning does not shuffle or deduplicate, and only parses timestamps for in-scope flights.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from skylull.functions.codes import (
    FILED_FILE_TAG,
    ROUTE,
    TRACKED_FILE_TAG,
    extract_file_tag,
)
from skylull.functions.periods import BoundaryMode
from skylull.operators.calendar import Calendar
from skylull.operators.parsing import parse_filed, parse_tracked
from skylull.operators.scope import ScopeFilter

CLEAN_TRACKED_SCHEMA = (
    "origin string, destination string, time_difference bigint, typecode string, "
    "firstseen timestamp, filename string, is_during_covid boolean, lockdown_name string"
)
CLEAN_FILED_SCHEMA = (
    "origin string, destination string, filed_time_difference bigint, typecode string, "
    "actual_departure timestamp, filename string, is_during_covid boolean, "
    "delay_departure bigint, delay_arrival bigint"
)


def label_lockdowns(
    flights_df: DataFrame,
    lockdowns: Calendar,
    time_col: str,
    mode: BoundaryMode = BoundaryMode.INSTANTS,
) -> DataFrame:
    """Add ``lockdown_name``, with one row per matching lockdown or one with '' if none match."""
    joined_df = lockdowns.join(flights_df, time_col, mode)
    return joined_df.withColumn("lockdown_name", coalesce("period.name", lit(""))).drop(
        "period"
    )


def in_lockdown() -> Column:
    """Return a predicate that is true for flights labelled with a lockdown.

    Null is treated as '', since other CSV tools may convert empty strings to null.
    """
    return coalesce("lockdown_name", lit("")) != ""


def clean_tracked(
    raw_df: DataFrame,
    scope: ScopeFilter,
    lockdowns: Calendar,
    *extra_cols: str,
    whole_days: bool = False
) -> DataFrame:
    """Return in-scope tracked flights with duration, COVID flag, lockdown and ``extra_cols``.

    A flight that starts exactly on the boundary between two lockdowns produces a row for each. With
    ``whole_days``, periods include their entire end date and a flight matches at most one lockdown.
    """
    flights_df = parse_tracked(scope.keep(raw_df))
    covid = scope.study.covid
    if whole_days:
        flights_df = label_lockdowns(
            flights_df, lockdowns.latest(), "firstseen", BoundaryMode.WHOLE_DAYS
        )
        during_covid = covid.contains_whole_days("firstseen")
    else:
        flights_df = label_lockdowns(flights_df, lockdowns, "firstseen")
        during_covid = covid.contains("firstseen")
    return flights_df.select(
        *ROUTE,
        col("duration").alias("time_difference"),
        "typecode",
        "firstseen",
        extract_file_tag("source_path", TRACKED_FILE_TAG).alias("filename"),
        during_covid.alias("is_during_covid"),
        "lockdown_name",
        *extra_cols,
    )


def clean_filed(raw_df: DataFrame, scope: ScopeFilter) -> DataFrame:
    """Return all versions of in-scope filed flights with delays, filed duration and COVID flag."""
    return scope.keep(parse_filed(raw_df)).select(
        *ROUTE,
        col("filed_duration").alias("filed_time_difference"),
        "typecode",
        "actual_departure",
        extract_file_tag("source_path", FILED_FILE_TAG).alias("filename"),
        scope.study.covid.contains("actual_departure").alias("is_during_covid"),
        "delay_departure",
        "delay_arrival",
    )
