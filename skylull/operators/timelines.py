"""Skew-resistant window operations over the timeline of an aircraft or airport.

A window over one key's full history would send a hub, or a placeholder registration, to a single
task. Timelines are therefore partitioned into daily buckets, and only rows needed across a day
boundary are exchanged. Input rows hold their time as epoch seconds in a column named ``second``.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from skylull.functions.times import DAY_SECONDS


def time_bucket(epoch_seconds: Column, width: int = DAY_SECONDS) -> Column:
    """Return the index of the ``width``-second bucket containing ``epoch_seconds``."""
    return floor(epoch_seconds / width)


def explode_time_buckets(
    start: Column, end: Column, width: int = DAY_SECONDS
) -> Column:
    """Generate one row per time bucket overlapping the inclusive range ``start`` to ``end``."""
    return explode(sequence(time_bucket(start, width), time_bucket(end, width)))


def replicate_to_time_buckets(df: DataFrame, before: int, after: int) -> DataFrame:
    """Replicate each row to every bucket from ``before`` seconds earlier to ``after`` seconds later.

    ``slice`` holds the bucket index, and ``at_home`` flags the copy in the row's own bucket.
    """
    epoch_seconds = col("second")
    replicated_df = df.withColumn(
        "slice", explode_time_buckets(epoch_seconds - before, epoch_seconds + after)
    )
    return replicated_df.withColumn(
        "at_home", col("slice") == time_bucket(epoch_seconds)
    )


def rolling_sum(
    value_col: str, window: WindowSpec, start_offset: int, end_offset: int
) -> Column:
    """Sum ``value_col`` between two inclusive offsets, in seconds relative to the current row.

    Computed as the difference of two cumulative sums, because Spark re-aggregates a sliding frame
    for every row.
    """

    def cumulative_sum(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum(value_col).over(frame), lit(0))

    return cumulative_sum(end_offset) - cumulative_sum(start_offset - 1)


def with_adjacent_rows(
    df: DataFrame, key: str, tie_breaker: str, wanted: Column
) -> DataFrame:
    """Return rows matching ``wanted`` with their key's ``previous`` and ``next`` row, across any gap.

    Most rows have both neighbours in their own bucket. The first and last row of each bucket are
    then resolved in one window partition per key, which therefore holds at most two rows per day.
    Interior rows remain partitioned by bucket.
    """
    row_struct = struct(*(name for name in df.columns if name != key))
    window = Window.partitionBy(key, "slice").orderBy("second", tie_breaker)
    neighbours = {
        "previous": lag(row_struct).over(window),
        "next": lead(row_struct).over(window),
    }
    is_interior = col("previous").isNotNull() & col("next").isNotNull()
    return (
        df.withColumn("slice", time_bucket(col("second")))
        .withColumns(neighbours)
        .where(wanted | ~is_interior)
        .withColumn("slice", when(is_interior, col("slice")))
        .withColumns(
            {name: coalesce(name, neighbour) for name, neighbour in neighbours.items()}
        )
        .where(wanted)
        .drop("slice")
    )
