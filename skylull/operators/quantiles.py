"""Exact quantiles of whole-second measures, computed from a histogram.

Rows are pre-aggregated to a count per distinct value. Ranking then processes one row per value
regardless of the number of flights, so a high-traffic route costs little more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and value, with its ``frequency`` and the columns from ``rank``."""
    return rank(
        df.groupBy(*keys, value_col).agg(count("*").alias("frequency")), keys, value_col
    )


def rank(histogram: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``group_size`` and ``rows_through``, the inclusive cumulative frequency in the group."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.sum("frequency")
    return histogram.withColumns(
        {
            "rows_through": row_count.over(cumulative_window),
            "group_size": row_count.over(group_window),
        }
    )


def quantile(
    value_col: str, probability: float, over: WindowSpec | None = None
) -> Column:
    """Return an aggregate for the linearly interpolated quantile of a ranked histogram.

    If ``over`` is given, return a window expression that gives each row its group's quantile.
    """
    position = probability * (col("group_size") - 1)
    aggregates = [
        _value_at_rank(value_col, floor(position)),
        _value_at_rank(value_col, ceil(position)),
        F.max(position - floor(position)),
    ]
    lower, upper, fraction = (
        aggregates if over is None else (agg.over(over) for agg in aggregates)
    )
    return lower + (upper - lower) * fraction


def lower_median(value_col: str) -> Column:
    """Return an aggregate for a ranked histogram's median, using the lower of two middle values."""
    return _value_at_rank(value_col, floor((col("group_size") - 1) / 2))


def _value_at_rank(value_col: str, position: Column) -> Column:
    return F.min(when(col("rows_through") > position, col(value_col)))
