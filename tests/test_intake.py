"""Tests for feed folder ingestion and control totals. All flight data is synthetic."""

import bz2
import gzip

import pytest
from pyspark.sql.functions import spark_partition_id, udf

from skylull import Inputs
from skylull.operators.parsing import parse_filed, parse_tracked
from skylull.plans.intake import compute_control_totals
from skylull.sources.files import write_named_files
from skylull.sources.scratch import materialize
from tests.support.comparison import at, collect_sorted
from tests.support.flights import filed_row, raw_filed, raw_tracked, tracked_row
from tests.support.scans import collect_stage_metrics


def test_delivery_key_is_evaluated_once_per_file(spark):
    call_count = spark.sparkContext.accumulator(0)

    def extract_folder(path):
        call_count.add(1)
        return path and path.partition("/")[0]

    flights = [
        tracked_row(
            source_path=f"a/{n % 2}.csv", destination=f"X{n % 15}", typecode=f"T{n % 7}"
        )
        for n in range(210)
    ]
    row_with_nulls = tracked_row(source_path="b/0.csv", origin=None, typecode=None)
    tracked_df = parse_tracked(
        raw_tracked(spark, *flights, row_with_nulls, tracked_row(source_path=None))
    )
    filed_df = parse_filed(raw_filed(spark, filed_row(source_path="a/0.csv")))
    totals_df = compute_control_totals(
        tracked_df, filed_df, {"folder": udf(extract_folder)("source_path")}
    )
    assert set(map(tuple, totals_df.drop("earliest", "latest").collect())) == {
        ("filed", "a", 1, 1, 1, 3600),
        ("tracked", "a", 210, 15, 7, None),
        ("tracked", "b", 1, 0, 0, None),
        ("tracked", None, 1, 1, 1, None),
    }
    assert call_count.value == 5


def test_control_totals_scan_each_feed_once(spark):
    tracked_df = materialize(parse_tracked(raw_tracked(spark, *[tracked_row()] * 600)))
    filed_df = materialize(parse_filed(raw_filed(spark, *[filed_row()] * 400)))
    stages = collect_stage_metrics(
        spark, lambda: compute_control_totals(tracked_df, filed_df).collect()
    )
    assert 1000 <= sum(stage.inputRecords() for stage in stages) < 1020


def test_control_totals_handle_null_empty_and_duplicate_values(spark):
    negative_duration_row = tracked_row(lastseen="2019-06-01 09:59:00", source_path="a")
    tracked_df = raw_tracked(
        spark,
        *[negative_duration_row] * 2,
        tracked_row("2019-06-02 10:00:00", origin="", typecode="", source_path="a"),
        tracked_row("unreadable", destination=None, typecode="B738 ", source_path="a"),
        tracked_row(
            None, origin=None, destination=None, typecode=None, source_path=None
        ),
    )
    filed_df = raw_filed(spark, *[filed_row(source_path="a")] * 2)
    earliest = at("2019-06-01 10:00")
    latest = at("2019-06-02 10:00")
    assert collect_sorted(
        compute_control_totals(parse_tracked(tracked_df), parse_filed(filed_df))
    ) == [
        ("filed", "a", 2, 1, 1, earliest, earliest, 7200),
        ("tracked", None, 1, 0, 0, None, None, None),
        ("tracked", "a", 4, 2, 3, earliest, latest, -120),
    ]
    empty_df = compute_control_totals(
        parse_tracked(raw_tracked(spark)), parse_filed(raw_filed(spark))
    )
    assert collect_sorted(empty_df) == []


def test_compressed_files_are_balanced_across_partitions(spark, tmp_path):
    content = (
        b"origin,destination,typecode,firstseen,lastseen\n"
        + b"EHAM,EGLL,B738,,\n" * 2000
    )
    for i in range(4):
        (tmp_path / f"{i}.csv").write_bytes(content)
        (tmp_path / f"{i}.csv.bz2").write_bytes(bz2.compress(content))
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set("spark.sql.files.minPartitionNum", 4)
    raw_df = Inputs(session, str(tmp_path), multi_line=True).raw_tracked()
    partition_sizes = [
        count
        for _, count in collect_sorted(raw_df.groupBy(spark_partition_id()).count())
    ]
    assert partition_sizes == [2000] * 8


@pytest.mark.parametrize(
    ("name", "unpack"),
    [("a", bytes), ("a.gz", gzip.decompress), ("a.bz2", bz2.decompress)],
)
def test_multipart_file_has_single_header(name, unpack, spark, tmp_path):
    contents_df = spark.range(4).selectExpr(
        f"'{name}' AS name", "id DIV 2 AS part", "id AS place", "string(id) AS content"
    )
    write_named_files(contents_df, str(tmp_path), head="n:")
    assert unpack((tmp_path / name).read_bytes()) == b"n:0123"
