"""Data quality reports on the feeds and lookup tables, and counts of rows removed by scope rules."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    to_date,
    translate,
    trim,
    when,
)

from skylull.functions.codes import ROUTE, parse_delivery_start
from skylull.functions.shares import share_of_total
from skylull.functions.times import parse_filed_time
from skylull.operators.parsing import FILED_TIME_COLUMNS, parse_tracked
from skylull.operators.reshaping import stack
from skylull.operators.scope import ScopeFilter
from skylull.study import DEFAULT_STUDY, Study

LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"


def summarize_scope_outcomes(
    tracked: DataFrame, filed: DataFrame, scope: ScopeFilter
) -> DataFrame:
    """Count rows by feed and the first scope rule they fail, with their share of the feed."""
    outcome_counts = (
        scope.with_outcome(_union_feeds(tracked, filed, *ROUTE, "typecode"))
        .groupBy("feed", "outcome")
        .agg(count("*").alias("row_count"))
    )
    return outcome_counts.withColumn("share", share_of_total("row_count", "feed"))


def profile_deliveries(
    raw_tracked: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count rows, exact duplicates and failures of each quality check per source file."""
    distinct_rows = raw_tracked.groupBy(*raw_tracked.columns).agg(
        count("*").alias("copies")
    )
    duration = col("duration")
    error_conditions = {
        "missing_airport": col("origin").isNull() | col("destination").isNull(),
        "missing_type": col("typecode").isNull(),
        "bad_time": duration.isNull(),
        "non_positive_duration": duration <= 0,
        "over_cap": duration >= study.duration_cap,
    }

    def sum_if(condition: Column, count_col: str) -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0))

    # Pre-aggregate by day so each file name is parsed once per day rather than once per row.
    daily_counts = (
        parse_tracked(distinct_rows)
        .groupBy("source_path", to_date("firstseen").alias("day"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            *(
                sum_if(condition, "copies").alias(name)
                for name, condition in error_conditions.items()
            ),
        )
    )
    return daily_counts.groupBy("source_path").agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "repeated_rows", *error_conditions)
        ),
        sum_if(col("day") < parse_delivery_start("source_path"), "row_count").alias(
            "late_rows"
        ),
    )


def with_validation_errors(raw_filed: DataFrame) -> DataFrame:
    """Add the four parsed timestamps and ``reasons``: comma-separated errors, or '' if valid."""
    parsed = raw_filed.withColumns(
        {
            parsed_col: parse_filed_time(raw_col)
            for raw_col, parsed_col in FILED_TIME_COLUMNS.items()
        }
    )
    error_conditions = {
        "missing_code": _any(
            *(isnull(code_col) for code_col in ("adep", "ades", "ac_type"))
        ),
        "malformed_airport": _any(
            *(~col(c).rlike(r"\A[A-Z]{4}\z") for c in ("adep", "ades"))
        ),
        "missing_time": _any(*(isnull(raw_col) for raw_col in FILED_TIME_COLUMNS)),
        "unreadable_time": _any(
            *(
                isnotnull(raw_col) & isnull(parsed_col)
                for raw_col, parsed_col in FILED_TIME_COLUMNS.items()
            )
        ),
        "filed_order": col("filed_arrival") <= col("filed_departure"),
        "actual_order": col("actual_arrival") <= col("actual_departure"),
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in error_conditions.items())
    )
    return parsed.withColumn("reasons", reasons)


def find_types_without_seats(
    tracked: DataFrame, filed: DataFrame, aircraft: DataFrame
) -> DataFrame:
    """Find aircraft types in the feeds with no seat count, suggesting codes for misspelled ones."""
    type_counts = (
        _union_feeds(tracked, filed, "typecode")
        .where(col("typecode").isNotNull())
        .groupBy("typecode")
        .agg(
            *(
                count_if(col("feed") == feed).alias(f"{feed}_rows")
                for feed in ("tracked", "filed")
            )
        )
    )
    normalized_code = translate(trim("typecode"), LOWER_CASE, LOWER_CASE.upper())
    is_listed = col("code").isNotNull()
    suggestions = aircraft.select(col("code").alias("suggested_code"))
    problem = (
        when(is_listed, "no_seats")
        .when(col("suggested_code").isNotNull(), "misspelled")
        .otherwise("unlisted")
    )
    return (
        type_counts.join(aircraft, col("typecode") == col("code"), "left")
        .where(col("passengers").isNull())
        .join(
            suggestions, ~is_listed & (normalized_code == col("suggested_code")), "left"
        )
        .withColumn("problem", problem)
        .select("typecode", "problem", "suggested_code", "tracked_rows", "filed_rows")
    )


def _union_feeds(tracked: DataFrame, filed: DataFrame, *columns: str) -> DataFrame:
    feeds = {"tracked": tracked, "filed": filed}
    return stack(
        df.select(lit(name).alias("feed"), *columns) for name, df in feeds.items()
    )


def _any(*conditions: Column) -> Column:
    return reduce(operator.or_, conditions)
