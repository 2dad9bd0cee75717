"""Restate the stored cleaned flights after the manually maintained lookup tables change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from skylull.functions.codes import ROUTE
from skylull.functions.times import year_and_month
from skylull.operators.calendar import Calendar
from skylull.operators.cleaning import CLEAN_TRACKED_SCHEMA, clean_tracked
from skylull.operators.scope import ScopeFilter
from skylull.session import prepare_session
from skylull.sources.batches import AppendTable, BatchFolder, Ranges
from skylull.sources.scratch import Workspace

DAYS_PER_PARTITION = 91


class RestatedFlights:
    """Cleaned tracked flights, partitioned by time so that only changed partitions are rewritten.

    Each restatement is atomic and can be retried if interrupted. Nothing is written to the table
    if no rows change.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partition_days: int = DAYS_PER_PARTITION
    ) -> None:
        self._batches = BatchFolder(prepare_session(spark), folder)
        ranges = Ranges.of_days("firstseen", partition_days)
        self._flights = AppendTable(
            self._batches, "flights", CLEAN_TRACKED_SCHEMA, ranges=ranges
        )

    def read(self) -> DataFrame:
        return self._flights.read()

    def restate(
        self, raw_tracked: DataFrame, scope: ScopeFilter, lockdowns: Calendar
    ) -> DataFrame:
        """Recompute the table with the given lookups and return a summary of the changes."""
        before = self.read()
        with Workspace(self._batches.spark) as workspace:
            recomputed = workspace.store(clean_tracked(raw_tracked, scope, lockdowns))
            differences = _count_row_occurrences(before, recomputed).where(
                "rows_before <> rows_after"
            )
            if changed_partitions := self._flights.ranges.touched_by(differences):
                with self._batches.commit() as batch:
                    self._flights.replace(changed_partitions, recomputed, batch)
        return count_changes_by_route_month(before, self.read())


def count_changes_by_route_month(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the added and removed rows for each route and month that changed.

    Duplicates count individually, and an updated row counts as one removal and one addition.
    """
    delta = col("rows_after") - col("rows_before")
    return (
        _count_row_occurrences(before, after)
        .groupBy(*ROUTE, *year_and_month("firstseen"))
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum(greatest(delta, lit(0))).alias("rows_added"),
            F.sum(greatest(-delta, lit(0))).alias("rows_removed"),
            F.sum("rows_after").alias("rows_after"),
        )
        .where("rows_added > 0 OR rows_removed > 0")
    )


def _count_row_occurrences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in ``before`` and in ``after``."""
    is_after = col("is_after")
    versions = before.withColumn("is_after", lit(False)).unionByName(
        after.withColumn("is_after", lit(True))
    )
    return versions.groupBy(*before.columns).agg(
        count_if(~is_after).alias("rows_before"), count_if(is_after).alias("rows_after")
    )
