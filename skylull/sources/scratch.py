"""Materialize intermediate results in shared storage so they survive executor loss.

Results are written as Parquet. This truncates lineage like a checkpoint and also gives the planner
their actual size, whereas a checkpoint propagates an estimate that each join in a loop multiplies.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast

from skylull.session import get_shuffle_partitions
from skylull.sources.storage import Storage
from skylull.sources.tables import broadcast_if_small

MAX_BROADCAST_ROWS = 500_000


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique temporary path that is cleaned up when the application exits."""
    return f"{Storage(spark).scratch_folder()}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, to avoid recomputation on reuse."""
    return _materialize_to_path(rows, scratch_path(rows.sparkSession, "rows"))


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize a large DataFrame bucketed by join key, so only the other side is shuffled.

    Spark only reads bucketing metadata from the catalog, so the table is briefly registered there.
    """
    spark = rows.sparkSession
    table_name = f"skylull_{uuid4().hex}"
    writer = rows.write.bucketBy(get_shuffle_partitions(spark), key)
    writer.saveAsTable(table_name, "parquet", path=scratch_path(spark, "rows"))
    bucketed_df = spark.table(table_name).select("*")
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def materialize_with_metrics(rows: DataFrame, *metrics: Column) -> tuple[Any, ...]:
    """Return the materialized DataFrame, followed by metrics aggregated in the same pass."""
    return _store_with_metrics(materialize, rows, metrics)


class Workspace:
    """Context manager that stores a multi-step job's intermediate tables and deletes them on exit.

    The job's final result must therefore be materialized before the context exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._storage = Storage(spark)
        self._tables: list[tuple[DataFrame, ExitStack]] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard(*(table for table, _ in self._tables))

    def store(self, rows: DataFrame) -> DataFrame:
        with ExitStack() as cleanup:
            temp_dir = cleanup.enter_context(self._storage.temporary_folder())
            table = _materialize_to_path(rows, f"{temp_dir}/rows")
            self._tables.append((table, cleanup.pop_all()))
        return table

    def store_measuring(self, rows: DataFrame, *metrics: Column) -> tuple[Any, ...]:
        return _store_with_metrics(self.store, rows, metrics)

    def discard(self, *tables: DataFrame) -> None:
        """Delete any of ``tables`` owned by this workspace, e.g. a previous iteration's state."""
        discard_ids = {id(table) for table in tables}
        for table, cleanup in self._tables:
            if id(table) in discard_ids:
                cleanup.close()
        self._tables = [
            entry for entry in self._tables if id(entry[0]) not in discard_ids
        ]


def materialize_lookup(summary_df: DataFrame) -> DataFrame:
    """Materialize an aggregate to join back to a large table, with a broadcast hint if small."""
    path = scratch_path(summary_df.sparkSession, "lookup")
    return broadcast_if_small(_materialize_to_path(summary_df, path), path)


def broadcast_if_few_rows(rows: DataFrame, row_count_bound: int) -> DataFrame:
    """Broadcast a narrow DataFrame to avoid a shuffle if its row count upper bound is low."""
    return broadcast(rows) if row_count_bound <= MAX_BROADCAST_ROWS else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context, preserving lineage, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _materialize_to_path(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metrics: Sequence[Column],
) -> tuple[Any, ...]:
    observation = Observation()
    exprs = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    stored_df = store_fn(
        rows.observe(observation, *(m.alias(name) for name, m in exprs.items()))
    )
    values = observation.get
    return stored_df, *(values[name] for name in exprs)
