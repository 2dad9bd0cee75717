"""Tests for the physical plan properties that the jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from skylull import Inputs
from skylull.models.segments import SegmentModel
from skylull.operators import skew
from skylull.operators.cleaning import clean_filed, clean_tracked
from skylull.queries.catalog import get_all_queries
from skylull.sources import tables as stored_tables
from tests.support.comparison import collect_sorted
from tests.support.flights import write_files


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def inputs(spark, tables) -> Inputs:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return Inputs.in_folder(session, tables)


def test_cleaning_avoids_shuffle_and_pushes_down_filters(inputs):
    tracked_plan = get_physical_plan(
        clean_tracked(inputs.raw_tracked(), inputs.scope(), inputs.lockdowns())
    )
    filed_plan = get_physical_plan(clean_filed(inputs.raw_filed(), inputs.scope()))
    assert "Exchange hashpartitioning" not in tracked_plan + filed_plan
    assert (
        "StringStartsWith(origin,EH)" in tracked_plan
        and "StringStartsWith(adep,EH)" in filed_plan
    )
    assert "callsign" not in tracked_plan and "latitude" not in filed_plan


def test_csv_scan_uses_filter_pushdown_and_column_pruning(inputs, tmp_path):
    header = "callsign,origin,destination,typecode,firstseen,lastseen\n"
    raw_df = Inputs(
        inputs.spark, tracked_path=write_files(tmp_path, {"a.csv": header})
    ).raw_tracked()
    plan = get_physical_plan(clean_tracked(raw_df, inputs.scope(), inputs.lockdowns()))
    assert "StringStartsWith(origin,EH)" in plan and "callsign" not in plan


def test_large_lookup_is_joined_without_broadcast(inputs, monkeypatch):
    codes_df = inputs.raw_tracked().select("origin", "destination", "typecode")
    broadcast_join_df = inputs.scope().keep(codes_df)
    monkeypatch.setattr(stored_tables, "MAX_BROADCAST_BYTES", 0)
    shuffle_join_df = inputs.scope().keep(codes_df)
    assert "Broadcast" in get_physical_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert collect_sorted(shuffle_join_df) == collect_sorted(broadcast_join_df)


def test_hot_key_is_salted_when_summary_is_too_large_to_broadcast(inputs, monkeypatch):
    monkeypatch.setattr(skew, "is_small", lambda *_: False)
    inputs.spark.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = inputs.spark.range(8000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    summary_df = skewed_df.groupBy("key").count().withColumn("weight", col("count"))
    joined_df = skew.join_summary_with_skew_handling(
        skewed_df, summary_df, "anywhere", ["key"]
    )
    assert collect_sorted(joined_df) == [(0, 4000)] * 4000 + [
        (key, 1) for key in range(1, 8000, 2)
    ]
    assert (
        max(
            size
            for _, size in collect_sorted(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 3000
    )


def test_other_features_are_broadcast_when_tail_number_table_is_large(
    inputs, monkeypatch, tmp_path
):
    model = SegmentModel(str(tmp_path / "votes"), inputs.aircraft())
    model.fit(inputs.filed())
    monkeypatch.setattr(skew, "is_small", lambda _, path: not path.endswith("kind=0"))
    assert get_physical_plan(model.score(inputs.filed())).count("SortMergeJoin") == 1


def test_flights_are_partially_deduplicated_before_shuffle(inputs):
    pre_shuffle_plan = get_physical_plan(inputs.current_filed()).partition("Exchange")[
        2
    ]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


@pytest.mark.parametrize(
    ("name", "times"),
    [
        ("route_survival", 1),
        ("daily_peak_airborne", 2),
        ("lockdown_duration_quartiles", 2),
    ],
)
def test_filters_do_not_reparse_timestamps(name, times, spark, tables):
    plan_nodes = get_physical_plan(get_all_queries()[name](spark, tables)).splitlines()
    parse_nodes = [node for node in plan_nodes if "RLIKE" in node]
    assert len(parse_nodes) == 1 and "Filter" not in parse_nodes[0]
    assert len(set(re.findall(r"RLIKE\((\w+)", parse_nodes[0]))) == times


@pytest.mark.parametrize(
    "name",
    [
        "match_tracked_to_filed",
        "delay_by_congestion",
        "hub_connection_counts",
        "daily_peak_airborne",
    ],
)
def test_timeline_queries_use_time_sliced_windows_without_joins(name, spark, tables):
    plan = get_physical_plan(get_all_queries()[name](spark, tables))
    assert not re.search("Join|Cartesian|Python", plan)
    window_nodes = [
        node for node in re.findall(r"- Window \[.*", plan) if "row_number" not in node
    ]
    assert window_nodes and all("slice" in node for node in window_nodes)


@pytest.mark.parametrize("name", ["aircraft_turnarounds", "fill_missing_airports"])
def test_adjacent_flight_queries_scan_input_once(name, spark, tables):
    result_df = get_all_queries()[name](spark, tables)
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
