"""A local SparkSession tuned for many small jobs."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skylull import build_session
from skylull.operators import graphs
from skylull.sources import scratch, tables


def local_session(checkpoint_dir: Path) -> SparkSession:
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "2m",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-Xms3g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m "
                "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
            ),
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def force_large_input_plans(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable size-based broadcasts so small inputs get large-input plans. For use in fixtures."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(graphs, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
