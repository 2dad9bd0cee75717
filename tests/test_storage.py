"""Tests for readers and writers, on synthetic files and values."""

from pathlib import Path

import pytest

from skylull.sources import lookups, tables
from skylull.sources.scratch import Workspace, scratch_path
from skylull.sources.storage import Storage
from tests.support.comparison import at, make_df, sort_rows, collect_sorted
from tests.support.flights import write_files


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "back\\slash",
        "#é",
        "null",
        '"',
    ]
    rows = [(text, at("2020-01-01 00:00:00.000001"), 0.1 + 0.2, True) for text in texts]
    rows.append((None, None, None, None))
    df = make_df(
        spark, "text string, time timestamp, number double, flag boolean", rows
    )
    assert collect_sorted(tables.write_csv(df, str(tmp_path / "out"))) == sort_rows(
        rows
    )


def test_csv_header_schema_mismatch_raises(spark, tmp_path):
    input_dir = write_files(tmp_path, {"swapped.csv": "b,a\n1,2\n"})
    with pytest.raises(Exception, match="CSV header does not conform"):
        tables.read_csv(spark, [input_dir], "a int, b int").collect()


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(4).selectExpr("assert_true(id < 3) IS NULL AS fine")
    with pytest.raises(Exception, match="is not true"):
        tables.write_parquet(failing_df, str(tmp_path / "out"))
    assert not list(tmp_path.iterdir())


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(scratch_path(spark, "rows")).parent.parent == Path(checkpoint_dir)


def test_workspace_deletes_tables_on_discard_and_exit(spark):
    with Workspace(spark) as workspace:
        first_df = workspace.store(spark.range(3))
        second_df = workspace.store(spark.range(4))
        files = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (first_df, second_df)
        ]
        workspace.discard(first_df, spark.range(1))
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()


def test_remove_published_rejects_paths_not_published_by_this_run(spark, tmp_path):
    write_files(tmp_path, {"theirs/part/a.csv": "a\n"})
    with pytest.raises(PermissionError):
        Storage(spark).remove_published(f"{tmp_path}/theirs/part")


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        Storage(spark).shared_folder()


def test_lookup_columns_are_resolved_regardless_of_case_and_order(spark, tmp_path):
    csv_text = '﻿PASSENGERS;note;code;Model\r\n20;x;A1;"a; ""b"""\r\n'
    write_files(tmp_path, {"types.csv": csv_text})
    path = str(tmp_path / "types.csv")
    assert collect_sorted(lookups.read_aircraft(spark, path)) == [("A1", 'a; "b"', 20)]
    with pytest.raises(ValueError, match="lacks the columns icao, country"):
        lookups.read_regions(spark, path)


def test_exported_lookup_matches_manually_maintained_file_format(spark, tmp_path):
    regions_df = make_df(
        spark, lookups.REGIONS.schema, [("EH", "Å, b"), ("EG", 'c; "d"')]
    )
    lookups.write_lookup_file(
        regions_df, str(tmp_path / "regions.csv"), lookups.REGIONS
    )
    csv_text = (tmp_path / "regions.csv").read_bytes().decode()
    assert csv_text == '\ufeffICAO;Country\r\nEG;"c; ""d"""\r\nEH;Å, b\r\n'
