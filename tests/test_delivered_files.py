"""Tests that CSV files on disk produce the same results as their rows in an archive table."""

import gzip
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, replace

from skylull import Inputs
from skylull.functions.paths import folder_name
from skylull.operators import delivered_files
from skylull.plans import compaction
from skylull.plans.compaction import MergedFolders, compact_folders, merge_result_sets
from skylull.plans.intake import load_tracked_files
from skylull.queries import files_sql
from skylull.queries.files import EXTRACT_COLUMNS
from skylull.sources import task_files
from skylull.sources.csv_files import CsvFiles
from skylull.sources.files import list_files
from skylull.sources.storage import Storage
from tests.support.comparison import assert_same_table, collect_sorted
from tests.support.failures import stopped_at
from tests.support.flights import csv_lines, write_files


@pytest.fixture(scope="module")
def root(duck, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("tree")
    write_files(
        folder, dict(duck.sql("SELECT file_path, body FROM landing_files").fetchall())
    )
    return folder


@pytest.fixture(scope="module")
def tree(spark, root):
    return Inputs(spark, landing_path=str(root)).landing_files()


def with_relative_paths(df, root: Path):
    return df.withColumn("file_path", replace("file_path", lit(f"{root}/")))


def records(paths) -> Counter:
    """Count CSV data rows, each keyed by its set of (column name, non-empty value) pairs."""
    counts = Counter()
    for header, *lines in filter(None, map(csv_lines, paths)):
        for line in lines:
            values = dict(reversed(list(zip(header, line))))
            counts[frozenset(item for item in values.items() if item[1])] += 1
    return counts


def test_directory_audit_matches_sql(tree, root, duck):
    audit_df = with_relative_paths(delivered_files.audit(tree), root)
    assert_same_table(audit_df, duck.sql(files_sql.LANDING_FILE_AUDIT))


def test_directory_union_by_name_matches_sql(tree, duck):
    union_df = delivered_files.union_by_name(
        tree, EXTRACT_COLUMNS, folder_name("file_path")
    )
    assert_same_table(union_df, duck.sql(files_sql.COMPACT_CSV_FOLDERS))


def test_rejected_files_and_rows_are_quarantined_with_reason(
    tree, root, duck, tmp_path
):
    accepted, rejected = load_tracked_files(tree, str(tmp_path))
    assert_same_table(
        with_relative_paths(accepted, root), duck.sql(files_sql.READ_TRACKED_BY_HEADER)
    )
    expected = duck.sql(
        f"""SELECT file_path, if(status = 'ok', 'wrong_field_count', status) AS reason,
            if(status = 'ok', malformed_lines, 1) AS count
        FROM ({files_sql.LANDING_FILE_AUDIT})
        WHERE status NOT IN ('ignored', 'no_rows') AND count > 0"""
    )
    assert_same_table(
        with_relative_paths(rejected, root).groupBy("file_path", "reason").count(),
        expected,
    )


@pytest.mark.parametrize("source", ["archive", "tree"])
def test_compaction_merges_parts_into_one_file_per_folder(
    source, spark, tables, root, tmp_path
):
    original_paths = sorted(root.rglob("*"))
    archive = Inputs.in_folder(spark, tables).landing_files()
    files = (
        archive
        if source == "archive"
        else CsvFiles.under(spark, str(root), chunk_bytes=97)
    )
    compact_folders(files, str(tmp_path / "merged"), part_bytes=500)
    assert sorted(root.rglob("*")) == original_paths
    for folder in root.glob("landing/*"):
        csv_paths = [
            path
            for path in folder.glob("*.csv")
            if not path.name.startswith("_SUCCESS")
        ]
        source_paths = list(filter(csv_lines, csv_paths))
        merged_path = tmp_path / "merged" / f"{folder.name}.csv"
        assert merged_path.is_file() == bool(source_paths)
        if source_paths:
            column_names = [
                name for path in sorted(source_paths) for name in csv_lines(path)[0]
            ]
            assert csv_lines(merged_path)[0] == list(dict.fromkeys(column_names))
            assert records([merged_path]) == records(source_paths)


def test_compaction_splits_each_line_once(tree, tmp_path, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(
        compaction, "write_named_files", lambda df, _: written_dfs.append(df)
    )
    compact_folders(tree, str(tmp_path / "out"))
    plan_nodes = (
        written_dfs[0]._jdf.queryExecution().optimizedPlan().toString().split("+- ")
    )
    (split_node,) = (node for node in plan_nodes if "split(line#" in node)
    assert split_node.count("split(line#") == 1 and "lambdafunction" not in split_node


def test_merge_handles_malformed_rows_and_irregular_headers(spark, tmp_path):
    # The malformed quotes and the invalid UTF-8 byte are synthetic test data.
    contents = {
        "a/1.csv": 'x,y\n1,2\n1,2\n3\n4,5,6\n,\n"7,""8""",9\n"open,10\n""\n',
        "a/2.csv": "y,x,z\n11,12,13\n14\n",
        "a/3.csv": "x,x\n15,16\n",
        "a/4.csv": '\ufeff"x",y,z,\r\n17,18,19,20\r\n\r\n21,',
        "a/5.csv": "",
        "b/1.csv": "x\n,surplus\n \n",
    }
    root = write_files(tmp_path / "in", contents)
    (tmp_path / "in/b/2.csv").write_bytes(b"x\n\xff\n")
    assert collect_sorted(MergedFolders(spark, str(tmp_path)).refresh(root)) == [
        ("a", 5, 5, 0, ["", "x", "y", "z"], 13),
        ("b", 2, 2, 0, ["x"], 3),
    ]
    a_lines, b_lines = (
        (tmp_path / f"merged/{name}.csv").read_text("utf-8").splitlines()
        for name in "ab"
    )
    assert Counter(a_lines) == Counter(
        [
            "x,y,z,",
            "1,2,,",
            "1,2,,",
            "3,,,",
            "4,5,,",
            ",,,",
            '"7,""8""",9,,',
            '"open,10,,',
        ]
        + ['"",,,', "12,11,13,", ",14,,", "15,,,", "17,18,19,20", "21,,,"]
    )
    assert sorted(b_lines) == [" ", '""', "x", "\ufffd"]


@pytest.fixture(params=[False, True], ids=["copying", "concatenating"])
def either_file_system(request, monkeypatch):
    """Use the local file system, with and without simulated native concatenation."""

    def fake_concatenate(_, uris):
        files = [Path(uri.removeprefix("file:")) for uri in uris]
        files[0].write_bytes(b"".join(file.read_bytes() for file in files))

    if request.param:
        monkeypatch.setattr(Storage, "can_concatenate", lambda *_: True)
        monkeypatch.setattr(Storage, "concatenate", fake_concatenate)


def test_merges_report_parts_into_one_file(spark, tmp_path, either_file_system):
    parts = {f"big/part-{i}.csv": f'n,note\n{i},"two\nlines"\n' for i in range(5)}
    merge_result_sets(
        spark, write_files(tmp_path / "in", parts), ["big"], str(tmp_path / "out")
    )
    header, *lines = csv_lines(tmp_path / "out/big.csv")
    assert header == ["n", "note"] and sorted(lines) == [
        [str(n), "two\nlines"] for n in range(5)
    ]


def test_reads_hidden_files_and_paths_with_special_characters(spark, tmp_path):
    names = [
        "a/x.csv",
        "a/_late.csv",
        "a/.h.csv",
        "_b/y.csv",
        "_b/b[1] 50%.csv",
        ".c/z:1.csv",
    ]
    contents = {name: f"n\n{name}\n" for name in [*names, "a/_SUCCESS.csv"]}
    root = write_files(tmp_path / "in", contents)
    compact_folders(CsvFiles.under(spark, root), str(tmp_path / "out"))
    merged = {
        path.name: sorted(csv_lines(path)[1:]) for path in tmp_path.glob("out/*.csv")
    }
    assert merged == {
        f"{folder}.csv": sorted([name] for name in names if name.startswith(folder))
        for folder in ("a", "_b", ".c")
    }
    listed_files = CsvFiles.at(spark, [f"{root}/{name}" for name in names])
    assert collect_sorted(
        delivered_files.union_by_position(listed_files, ["n"])
    ) == sorted(zip(names))


def test_listing_across_multiple_tasks_finds_all_files(spark, tmp_path):
    contents = {f"{i % 300}/{i}/file": "x" * (i % 3) for i in range(700)}
    listing_df = list_files(spark, [write_files(tmp_path, contents)]).drop("uri")
    assert dict(collect_sorted(listing_df)) == {
        f"{tmp_path}/{name}": len(text) for name, text in contents.items()
    }


def test_listing_task_batches_small_folders_and_reuses_connection(tmp_path):
    write_files(tmp_path, {f"{i % 200}/{i}": "" for i in range(1200)})
    batches = list(
        task_files.list_folders([pa.record_batch({"uri": [f"file:{tmp_path}"]})])
    )
    assert [len(batch) for batch in batches] == [1002, 198]
    uris = pa.Table.from_batches(batches)["uri"].to_pylist()
    assert set(uris) == {f"file:{path}" for path in tmp_path.glob("*/*")}
    first_fs, last_fs = (
        task_files.resolve_filesystem(uris[index])[0] for index in (0, -1)
    )
    assert (
        first_fs is last_fs
        and task_files.resolve_filesystem(uris[0], mapped=True)[0] is not first_fs
    )


def test_union_by_position_ignores_header_names(spark, tmp_path):
    write_files(
        tmp_path, {"a.csv": 'x,y\n1,"2,""3"""\n4\n', "b": "\ufeff\r\ny,x\r\n 5,6,7\r\n"}
    )
    (tmp_path / "c.gz").write_bytes(gzip.compress(b"z\n8,9"))
    files = CsvFiles.at(
        spark, [str(tmp_path / name) for name in ("a.csv", "b", "c.gz")]
    )
    union_df = delivered_files.union_by_position(files, ["first", "second"])
    assert collect_sorted(union_df) == [
        (" 5", "6"),
        ("1", '2,"3"'),
        ("4", None),
        ("8", "9"),
    ]
    empty_df = delivered_files.union_by_position(
        CsvFiles.at(spark, []), ["first", "second"]
    )
    assert (empty_df.columns, empty_df.count()) == (["first", "second"], 0)
    with pytest.raises(Exception, match="input does not exist.*missing.csv"):
        CsvFiles.at(spark, [str(tmp_path / "missing.csv")])


@pytest.mark.parametrize("codec", ["snappy", "lz4", "deflate"])
def test_reads_files_compressed_with_hadoop_codecs(codec, spark, tmp_path):
    text_df = spark.range(1, numPartitions=1).select(
        lit("\ufeff\r\nx,y\r\n1,2\r\n\nx,y\n3,4")
    )
    text_df.write.text(str(tmp_path / "in"), compression=codec)
    (tmp_path / "in/blank.deflate").write_bytes(zlib.compress(b"\n"))
    files = CsvFiles.at(spark, [str(tmp_path / "in")])
    union_df = delivered_files.union_by_position(files, ["x", "y"])
    assert collect_sorted(union_df) == [("1", "2"), ("3", "4"), ("x", "y")]
    assert sorted(row.header or [] for row in files.inventory().collect()) == [
        [],
        [],
        ["x", "y"],
    ]


@pytest.mark.parametrize("split_bytes", [3, 16, 2**20])
def test_reads_each_line_once_regardless_of_split_size(split_bytes, spark, tmp_path):
    prefixes = {
        "a b+[1].csv": "",
        "b.csv": "\ufeff",
        "c.csv": "\ufeff\r\n\n\n\n\n",
        "_d.csv": "\n",
    }
    root = write_files(
        tmp_path,
        {name: f"{prefix}n\n1\r\nn\n \na\rb\n2" for name, prefix in prefixes.items()},
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        lines = collect_sorted(
            CsvFiles.at(spark, [root, f"{root}/b.csv"]).records().select("line")
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines == sorted(zip(["1", "n", " ", "a\rb", "2"] * 5))


def test_small_files_bypass_spark_file_scan(spark, tmp_path):
    line_endings = ["", "\n", "\r\n\n", "\r"]
    contents = {
        f"{n % 7}/{n}.csv": f"\ufeffn\r\n{n}{line_endings[n % 4]}" for n in range(100)
    }
    contents["large.csv"] = "n\n" + "".join(f"{n}\n" for n in range(100, 200))
    root = write_files(tmp_path, contents)
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"n\n200"))
    (tmp_path / "b.deflate").write_bytes(zlib.compress(b"n\n201"))
    files = CsvFiles.listed(list_files(spark, [root]), lit(True), chunk_bytes=64)
    assert collect_sorted(files.records().select("line")) == sorted(
        (str(n),) for n in range(202)
    )
    scanned_files = {Path(uri).name for uri in files.chunks.inputFiles() if root in uri}
    assert scanned_files == {"large.csv", "b.deflate"}


def test_refresh_skips_unchanged_folders_and_recovers_from_failure(spark, tmp_path):
    initial_files = {
        "a/1.csv": "x\n1\n",
        "_b/1.csv": "x\n2\n",
        "c/notes.txt": "made up",
        "d/1.csv": "",
    }
    root = write_files(tmp_path / "in", initial_files)
    job = MergedFolders(spark, str(tmp_path / "out"))
    job.refresh(root)
    initial_stat = (tmp_path / "out/merged/_b.csv").stat()
    write_files(tmp_path / "in", {"a/.2.csv": "y,x\n3,4\n3,4\n", "_b/_SUCCESS": ""})
    with stopped_at("1"):
        job.refresh(root)
    assert collect_sorted(job.refresh(root)) == [
        ("_b", 1, 0, 1, ["x"], 1),
        ("a", 2, 1, 0, ["x", "y"], 3),
        ("c", 0, 0, 1, [], 0),
        ("d", 1, 0, 0, [], 0),
    ]
    assert (
        tmp_path / "out/merged/_b.csv"
    ).stat().st_mtime_ns == initial_stat.st_mtime_ns
    assert records([tmp_path / "out/merged/a.csv"]) == records(
        tmp_path.glob("in/a/*.csv")
    )
    assert {row.new_files for row in job.refresh(root).collect()} == {0}
