"""Streaming sources for feeds: watch a folder for new files, or replay a stored feed."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skylull.session import run_concurrently, get_shuffle_partitions
from skylull.sources.feeds import FEEDS, Feed, read_feed, scan_feed_files
from skylull.sources.inputs import Inputs
from skylull.sources.scratch import scratch_path
from skylull.sources.storage import Storage
from skylull.sources.tables import detect_format
from skylull.streaming.job import StreamJob

MAX_BYTES_PER_BATCH = 256 * 1024**3
MIN_FILES_PER_BATCH = 4
BYTES_PER_PARTITION = 32 * 1024**2

# By default Spark ignores files more than a week older than the newest file it has seen.
_NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    csv_header: Sequence[str] | None = None,
) -> DataFrame:
    """Stream raw rows from files arriving under ``folder``, using the feed's declared schema.

    Files are read as Parquet unless ``csv_header`` lists their columns. A CSV header mismatch
    fails the stream, because continuing would load values into the wrong columns.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH,
        **_NO_AGE_LIMIT_OPTIONS
    )
    if csv_header is None:
        return reader.schema(feed.schema).parquet(folder)
    feed.check_header(csv_header, folder)
    return scan_feed_files(reader, folder, csv_header, feed)


def replay(job: StreamJob, inputs: Inputs, batches: int = 3) -> DataFrame:
    """Replay the stored feeds through a new job in several micro-batches and return its result."""
    spark = job.spark
    total_bytes = sum(
        Storage(spark).size_in_bytes(inputs.path_of(name)) for name in job.reads
    )
    batches = max(batches, math.ceil(total_bytes / MAX_BYTES_PER_BATCH))
    stream_factories = [
        partial(
            _create_replay_stream,
            spark,
            inputs.path_of(name),
            FEEDS[name],
            columns,
            batches,
        )
        for name, columns in job.reads.items()
    ]
    target_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // BYTES_PER_PARTITION
    )
    streams = run_concurrently(spark, stream_factories)
    job.start(
        *streams, partitions=min(target_partitions, get_shuffle_partitions(spark))
    ).awaitTermination()
    return job.read()


def _create_replay_stream(
    spark: SparkSession, path: str, feed: Feed, columns: Sequence[str], batches: int
) -> DataFrame:
    """Stream a feed, staging a multi-file Parquet copy if it has too few files or isn't Parquet."""
    df = read_feed(spark, path, feed).select(*columns)
    num_files = len(df.inputFiles())
    if num_files < batches or detect_format(spark, path) != "parquet":
        path = scratch_path(spark, "playback")
        rows_per_file = math.ceil(df.count() / (batches * MIN_FILES_PER_BATCH))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        num_files = len(Storage(spark).matching(path, "*.parquet"))
    reader = spark.readStream.options(
        maxFilesPerTrigger=math.ceil(num_files / batches), **_NO_AGE_LIMIT_OPTIONS
    )
    return reader.schema(df.schema).parquet(path)
