"""Base classes for streaming jobs: storage location, triggers, and exactly-once batch merges.

Incoming files can contain flights from any month and all of them must be counted, so no job drops
late data with a watermark. Small running aggregates are kept in Spark's state store. State that
grows with the number of flights is kept in tables, and each batch reads only affected partitions.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skylull.session import SHUFFLE_PARTITIONS, prepare_session, get_shuffle_partitions
from skylull.sources.batches import Batch, BatchFolder


class StreamJob(ABC):
    """A job that stores its output and checkpoint in one folder and resumes from it on restart.

    ``reads`` maps the raw feeds that ``start`` takes, in order, to the columns used from each.
    """

    reads: ClassVar[Mapping[str, Sequence[str]]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = prepare_session(spark)
        self.folder = folder

    def start(
        self,
        *raw_feeds: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Process available data and stop, or trigger at interval ``every`` (e.g. '5 minutes').

        ``partitions`` overrides the session's shuffle partition count. Spark never coalesces
        stateful partitions, and keeps the count that the job was first started with.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(*raw_feeds).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        original_partitions = get_shuffle_partitions(self.spark)
        self.spark.conf.set(SHUFFLE_PARTITIONS, partitions or original_partitions)
        try:
            return writer.trigger(**trigger).start()
        finally:
            self.spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    @abstractmethod
    def _writer(self, *raw_feeds: DataFrame) -> DataStreamWriter: ...


class MergingJob(StreamJob):
    """A job that merges each micro-batch into stored tables, committed under the same batch ID."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.batches = BatchFolder(spark, f"{folder}/tables")

    @abstractmethod
    def _updates(self, *raw_feeds: DataFrame) -> DataFrame:
        """Return the stream of rows to merge."""

    @abstractmethod
    def _merge(self, batch_df: DataFrame, batch: Batch) -> None: ...

    def _writer(self, *raw_feeds: DataFrame) -> DataStreamWriter:
        updates = self._updates(*raw_feeds)
        return updates.writeStream.outputMode("update").foreachBatch(self._merge_once)

    def _merge_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.batches.has(batch_id):
            # Already committed before a restart. Evaluate it anyway to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.batches.commit() as batch:
            self._merge(batch_df, batch)
