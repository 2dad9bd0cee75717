"""Tables that are updated incrementally as deliveries arrive.

Each update is atomic and idempotent, so it is safe to interrupt it or to reprocess the same files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when
from pyspark.sql.types import StructType

from skylull.functions.codes import ROUTE, parse_delivery_start
from skylull.functions.times import year_and_month
from skylull.operators.calendar import Calendar
from skylull.operators.cleaning import CLEAN_TRACKED_SCHEMA, clean_tracked
from skylull.operators.parsing import FILED_TIME_COLUMNS, parse_filed
from skylull.operators.reshaping import stack
from skylull.operators.scope import ScopeFilter
from skylull.operators.selection import select_dated_departures
from skylull.operators.versions import get_latest_versions, find_newer_versions
from skylull.session import prepare_session
from skylull.sources.batches import (
    IDS_PER_PARTITION,
    AppendTable,
    BatchFolder,
    KeyedTable,
    Ranges,
)
from skylull.sources.scratch import (
    broadcast_if_few_rows,
    cached,
    materialize_with_metrics,
)


class _NewFiles:
    """The input's source files that are not yet listed in the manifest of processed files."""

    RECORD_SCHEMA = "source_path string, rows_read bigint"

    def __init__(self, input_df: DataFrame, manifest: AppendTable) -> None:
        files = input_df.groupBy("source_path").agg(count("*").alias("rows_read"))
        self._offered = input_df
        self.files, self.count, self._first_path = materialize_with_metrics(
            files.join(manifest.read(), "source_path", "anti"),
            count("*"),
            F.min("source_path"),
        )

    def rows(self, *file_columns: Column) -> DataFrame:
        """Return the rows of the new files, with ``file_columns`` evaluated once per file."""
        files = broadcast_if_few_rows(
            self.files.select("source_path", *file_columns), self.count
        )
        # Paths sort in delivery order, so this lower bound lets the scan skip most loaded data.
        recent = self._offered.where(col("source_path") >= self._first_path)
        return recent.join(files, "source_path")


class CurrentFiledFlights:
    """A table with one row per filed flight, taken from its latest delivery."""

    def __init__(
        self, spark: SparkSession, folder: str, partition_ids: int = IDS_PER_PARTITION
    ) -> None:
        timestamp_ddl = ", ".join(
            f"{name} timestamp" for name in FILED_TIME_COLUMNS.values()
        )
        self._batches = BatchFolder(prepare_session(spark), folder)
        self._flights = KeyedTable(
            self._batches,
            "flights",
            "flight_id bigint, origin string, destination string, typecode string, "
            f"{timestamp_ddl}, source_path string",
            key=["flight_id"],
            ranges=Ranges("flight_id", partition_ids),
        )

    def merge(self, raw_filed: DataFrame) -> None:
        """Upsert flights by ``flight_id``. An older delivery never overwrites a newer one."""
        flights = parse_filed(raw_filed).to(StructType.fromDDL(self._flights.schema))
        with cached(
            get_latest_versions(flights)
        ) as latest, self._batches.commit() as batch:
            existing = self._flights.read(self._flights.ranges.touched_by(latest))
            self._flights.upsert(find_newer_versions(latest, existing), batch)

    def read(self) -> DataFrame:
        return self._flights.read()


class CleanTrackedFlights:
    """The table of cleaned tracked flights, with a manifest of the files loaded into it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._batches = BatchFolder(prepare_session(spark), folder)
        self._files = AppendTable(self._batches, "files", _NewFiles.RECORD_SCHEMA)
        self._flights = AppendTable(
            self._batches, "flights", f"{CLEAN_TRACKED_SCHEMA}, source_path string"
        )

    def load(
        self, raw_tracked: DataFrame, scope: ScopeFilter, lockdowns: Calendar
    ) -> None:
        """Clean and append the rows of files that have not been loaded yet."""
        new_files = _NewFiles(raw_tracked, self._files)
        if not new_files.count:
            return
        with self._batches.commit() as batch:
            self._flights.append(
                clean_tracked(new_files.rows(), scope, lockdowns, "source_path"), batch
            )
            self._files.append(new_files.files, batch)

    def read(self) -> DataFrame:
        return self._flights.read().drop("source_path")

    def loaded_files(self) -> DataFrame:
        """Return the read and stored row counts and the ``firstseen`` range per loaded file."""
        stored = self._flights.read().select("source_path", "firstseen")
        return (
            stack([self._files.read(), stored])
            .groupBy("source_path")
            .agg(
                F.sum("rows_read").alias("rows_read"),
                count_if(isnull("rows_read")).alias("rows_stored"),
                F.min("firstseen").alias("earliest"),
                F.max("firstseen").alias("latest"),
            )
        )


class MonthlyRouteCounts:
    """Flight counts per route and month. Each file's on-time and late rows are merged exactly once.

    A row is late-arriving if its ``firstseen`` precedes the date range in its file name.
    """

    _KEY = (*ROUTE, "year", "month")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._batches = BatchFolder(prepare_session(spark), folder)
        self._counts = KeyedTable(
            self._batches,
            "counts",
            "origin string, destination string, year int, month int, "
            "flights bigint, late_flights bigint",
            key=self._KEY,
            ranges=Ranges("year"),
        )

    def merge_timely_rows(self, tracked: DataFrame) -> None:
        self._merge(tracked, late=False)

    def merge_late_rows(self, tracked: DataFrame) -> None:
        self._merge(tracked, late=True)

    def read(self) -> DataFrame:
        """Return the counts, with ``action`` showing how late-arriving data affected each row."""
        action = (
            when(col("late_flights") == 0, "unchanged")
            .when(col("late_flights") == col("flights"), "inserted")
            .otherwise("updated")
        )
        return self._counts.read().withColumn("action", action)

    def _merge(self, tracked: DataFrame, late: bool) -> None:
        manifest_name = "late_files" if late else "timely_files"
        manifest = AppendTable(self._batches, manifest_name, _NewFiles.RECORD_SCHEMA)
        new_files = _NewFiles(tracked, manifest)
        if not new_files.count:
            return
        new_rows = new_files.rows(parse_delivery_start("source_path").alias("start"))
        is_late = (col("firstseen") < col("start")).eqNullSafe(True)
        increments = (
            select_dated_departures(
                new_rows.where(isnotnull("destination")), "destination", "start"
            )
            .where(is_late == late)
            .groupBy(*ROUTE, *year_and_month("firstseen"))
            .agg(count("*").alias("flights"), count_if(is_late).alias("late_flights"))
        )
        with cached(increments), self._batches.commit() as batch:
            self._counts.add(increments, batch)
            manifest.append(new_files.files, batch)
