import pytest

from skylull.cli import main
from skylull.queries.catalog import get_all_queries
from tests.support.comparison import collect_sorted
from tests.support.flights import csv_lines, write_files


@pytest.fixture(autouse=True)
def running_session(spark):
    """Ensure a SparkSession is active for the CLI commands to reuse."""


def test_commands_run_end_to_end_from_raw_flights_to_series(
    data_root, tmp_path, capsys
):
    clean_dir, reports_dir, merged_dir, series_dir = (
        str(tmp_path / name) for name in ("clean", "reports", "merged", "series")
    )
    sample_dir = str(data_root / "sf0.001")
    main(
        [
            "clean-tracked",
            "--data",
            sample_dir,
            "--output",
            clean_dir,
            "--covid-end",
            "2021-01-01",
        ]
    )
    main(
        ["traffic-reports", "--clean", clean_dir, "--output", reports_dir]
        + ["--only", "hub_monthly_avg_duration", "--hub-destinations", "EGLL", "LFPG"]
    )
    main(["compact", "--landing", reports_dir, "--output", merged_dir])
    main(["series", "--results", merged_dir, "--output", series_dir])
    main(["preview", "--clean", clean_dir])

    points = [
        line for part in tmp_path.glob("series/*.csv") for line in csv_lines(part)[1:]
    ]
    assert {point[0] for point in points} == {
        "avg_timedif_EHAM_EGLL",
        "avg_timedif_EHAM_LFPG",
    }
    assert capsys.readouterr().out.count("\n|EH") == 10


def test_missing_input_exits_with_one_line_error(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["clean-filed", "--output", str(tmp_path / "clean")])
    assert exc_info.value.code == 1
    assert (
        capsys.readouterr().err
        == "skylull: this job needs the path of its filed input\n"
    )


def test_queries_can_be_listed_and_run(tables, capsys):
    main(["list"])
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())
    main(["query", "scope_rejection_counts", "--data", tables])
    assert "outcome" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("delay-study --no-reports", "clean/*.parquet"),
        ("audit", "*.csv"),
        ("lookups", "*.csv"),
        ("load-files", "rejected/*.parquet"),
        ("quarantine", "faulty/*.parquet"),
        ("update-clean", "batch=*/flights/part=*/*.parquet"),
        ("update-filed", "batch=*/flights/part=*/*.parquet"),
        ("update-counts", "batch=*/late_files/part=*/*.parquet"),
        ("restate", "batch=*/flights.whole/part=*/*.parquet"),
        ("ingest", "totals/*.parquet"),
        ("stack --columns origin destination", "*.csv"),
    ],
)
def test_command_writes_output(command, written, data_root, tmp_path):
    output_dir = tmp_path / "out"
    main(
        [
            *command.split(),
            "--data",
            str(data_root / "sf0.001"),
            "--output",
            str(output_dir),
        ]
    )
    assert list(output_dir.glob(written))


def test_stream_command_reads_csv_and_exports_results(spark, tmp_path):
    # Synthetic input file.
    header = ["icao24", "origin", "destination", "typecode", "firstseen", "lastseen"]
    content = ",".join(header) + "\naaaaaa,EHAM,EGLL,B738,2020-03-20 08:00:00,\n"
    input_dir = write_files(tmp_path / "inbox", {"a.csv": content})
    main(
        ["stream", "last-seen", "--tracked", input_dir, "--tracked-header", *header]
        + ["--output", str(tmp_path / "job"), "--export", str(tmp_path / "plain")]
    )
    exported_df = spark.read.parquet(str(tmp_path / "plain")).select(
        "icao24", "last_airport"
    )
    assert collect_sorted(exported_df) == [("aaaaaa", "EGLL")]
