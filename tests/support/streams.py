"""Helpers for running streaming jobs on test input."""

from pathlib import Path

from pyspark.sql import SparkSession

from skylull.sources.feeds import Feed
from skylull.streaming.deliveries import read_feed_stream
from skylull.streaming.job import StreamJob
from tests.support.comparison import make_df, collect_sorted


class StreamInput:
    def __init__(self, spark: SparkSession, folder: Path, feed: Feed) -> None:
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._feed = feed
        self.stream = read_feed_stream(spark, self._folder, feed)

    def deliver(self, *rows: dict) -> None:
        make_df(self._spark, self._feed.schema, rows).write.mode("append").parquet(
            self._folder
        )


def run_and_collect(job: StreamJob, *sources: StreamInput) -> list[tuple]:
    job.start(*(source.stream for source in sources)).awaitTermination()
    return collect_sorted(job.read())
