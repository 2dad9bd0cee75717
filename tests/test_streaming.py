"""Tests for streaming jobs under injected failures and out-of-order input."""

import os
import time

import pytest

from skylull import Inputs
from skylull.plans.cleaning import load_clean_tracked
from skylull.sources.feeds import FILED, TRACKED
from skylull.streaming.aircraft import Duties, LastSeen
from skylull.streaming.delays import MeanDelays
from skylull.streaming.deliveries import replay, read_feed_stream
from skylull.streaming.flights import CleanFlights, DistinctFlights, MatchedFlights
from skylull.streaming.traffic import RouteMonths, WeeklyDepartures
from tests.support.comparison import at, collect_sorted
from tests.support.failures import stopped_at
from tests.support.flights import LOCKDOWNS, filed_row, scope, tracked_row, write_files
from tests.support.streams import StreamInput, run_and_collect


@pytest.fixture
def tracked(spark, tmp_path) -> StreamInput:
    return StreamInput(spark, tmp_path / "tracked", TRACKED)


@pytest.fixture
def filed(spark, tmp_path) -> StreamInput:
    return StreamInput(spark, tmp_path / "filed", FILED)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.mark.parametrize("published", [False, True])
def test_batch_retry_is_idempotent(published, spark, tracked, folder):
    tracked.deliver(tracked_row("2020-01-02 10:00:00", destination="LFPG"))
    with stopped_at("0", published=published):
        run_and_collect(LastSeen(spark, folder), tracked)
    tracked.deliver(
        tracked_row("2020-01-01 10:00:00", destination="LEMD"),
        tracked_row("2020-01-03 10:00:00", destination=None),
    )
    assert run_and_collect(LastSeen(spark, folder), tracked) == [
        ("aaaaaa", 3, at("2020-01-01 10:00"), at("2020-01-03 10:00"), "LFPG")
    ]


@pytest.mark.parametrize(
    "kind", [RouteMonths, WeeklyDepartures, DistinctFlights, MatchedFlights]
)
def test_repeatedly_interrupted_job_matches_uninterrupted_run(
    kind, spark, filed, tracked, tmp_path
):
    job_args = [scope(spark).aircraft] if kind is WeeklyDepartures else []
    stream_inputs = [{"filed": filed, "tracked": tracked}[name] for name in kind.reads]

    def run_job(name: str) -> list[tuple]:
        return run_and_collect(
            kind(spark, str(tmp_path / name), *job_args), *stream_inputs
        )

    filed.deliver(filed_row())
    tracked.deliver(tracked_row())
    with stopped_at("0"):
        run_job("broken")
    tracked.deliver(tracked_row(), tracked_row("2019-06-01 10:20:00"))
    with stopped_at("1", published=True):
        run_job("broken")
    tracked.deliver(
        tracked_row("2019-06-01 10:20:00"), tracked_row("2019-05-31 10:00:00")
    )
    assert run_job("broken") == run_job("unbroken") != []


def test_batch_retry_does_not_duplicate_cleaned_flights(spark, tracked, tmp_path):
    job = CleanFlights(spark, str(tmp_path / "job"), scope(spark), LOCKDOWNS)
    # A mid-batch failure leaves data files without sink metadata, or sink metadata without a commit.
    missing_log_cases = [
        ["progress/commits", "clean/_spark_metadata"],
        ["progress/commits"],
    ]
    for batch_id, log_dirs in enumerate(missing_log_cases):
        tracked.deliver(tracked_row())
        expected = run_and_collect(job, tracked)
        for log_dir in log_dirs:
            for name in (str(batch_id), f".{batch_id}.crc"):
                (tmp_path / "job" / log_dir / name).unlink()
        assert (
            run_and_collect(job, tracked) == expected and len(expected) == batch_id + 1
        )


def test_late_arriving_records_merge_duties_and_update_start_time(
    spark, tracked, folder
):
    job = Duties(spark, folder)
    tracked.deliver(
        tracked_row("2020-01-01 06:00:00"), tracked_row("2020-01-01 18:00:00.5")
    )
    assert len(run_and_collect(job, tracked)) == 2
    tracked.deliver(tracked_row("2020-01-01 12:00:00", lastseen="2020-01-01 13:00:00"))
    with stopped_at("1", published=True):
        run_and_collect(job, tracked)
    tracked.deliver(tracked_row("2020-01-01 00:00:00"))
    assert run_and_collect(job, tracked) == [
        ("aaaaaa", at("2020-01-01"), at("2020-01-01 18:00:00.500"), 4, 3600)
    ]


def test_correction_retracts_flight_from_previous_group(spark, filed, folder):
    job = MeanDelays(spark, folder)
    filed.deliver(filed_row(source_path="b"))
    assert run_and_collect(job, filed) == [("EHAM", False, 2019, 1, 0, 0, 0)]
    filed.deliver(filed_row(source_path="c", adep=None, actual_off_block_time=None))
    with stopped_at("1"):
        run_and_collect(job, filed)
    filed.deliver(filed_row(source_path="a", adep="EHRD"))
    assert run_and_collect(job, filed) == [(None, False, None, 1, None, 0, None)]


def test_deduplicates_across_timestamp_formats(spark, tracked, folder):
    job = DistinctFlights(spark, folder)
    tracked.deliver(
        tracked_row("2019-01-01 10:00:00.5"), tracked_row("2022-01-01 10:00:00")
    )
    initial_rows = run_and_collect(job, tracked)
    tracked.deliver(
        tracked_row("2019-01-01 12:00:00.500+02:00", origin="EHRD"), tracked_row(None)
    )
    assert run_and_collect(job, tracked) == initial_rows and len(initial_rows) == 2


def test_match_is_written_once_regardless_of_feed_order(spark, filed, tracked, folder):
    job = MatchedFlights(spark, folder)
    tracked.deliver(
        tracked_row("2019-06-01 09:30:00"), tracked_row("2019-06-01 09:29:59.9")
    )
    assert run_and_collect(job, filed, tracked) == []
    filed.deliver(filed_row())
    assert len(run_and_collect(job, filed, tracked)) == 1
    tracked.deliver(
        tracked_row("2019-06-01 10:30:00.9"), tracked_row("2019-06-01 09:30:00")
    )
    assert [row[3] for row in run_and_collect(job, filed, tracked)] == [-1800, 1800]


def test_corrected_registration_does_not_duplicate_match(spark, filed, tracked, folder):
    job = MatchedFlights(spark, folder)
    filed.deliver(filed_row())
    tracked.deliver(
        tracked_row("2019-06-01 10:05:00"),
        tracked_row("2019-06-01 10:05:00", registration="QQ-BBB"),
        tracked_row("2019-06-01 10:10:00", registration="QQ-BBB"),
    )
    assert [row[3] for row in run_and_collect(job, filed, tracked)] == [300]
    filed.deliver(
        filed_row(ac_registration="QQ-BBB", source_path="raw/Flights_2019_07.csv")
    )
    assert [row[3] for row in run_and_collect(job, filed, tracked)] == [300, 600]


def test_csv_files_are_cleaned_incrementally(spark, tmp_path, folder):
    header = ["Typecode", "origin", "destination", "firstseen", "lastseen", "day"]
    csv_text = (
        ",".join(header)
        + "\nB738,EHAM,EGLL,2020-03-20 08:00:00,2020-03-20 09:00:00,x\n"
    )
    job = CleanFlights(spark, folder, scope(spark), LOCKDOWNS)
    for name in ("flightlist_20200301_20200331.csv", "late.csv"):
        input_dir = write_files(tmp_path / "inbox", {name: csv_text})
        job.start(
            read_feed_stream(spark, input_dir, TRACKED, header)
        ).awaitTermination()
    assert collect_sorted(
        job.read().select("filename", "time_difference", "lockdown_name")
    ) == [
        ("", 3600, "spring"),
        ("20200301_20200331", 3600, "spring"),
    ]
    assert collect_sorted(
        load_clean_tracked(spark, f"{folder}/clean")
    ) == collect_sorted(job.read())


def test_replay_processes_all_files_regardless_of_age(spark, tracked, tmp_path):
    for day in range(1, 7):
        tracked.deliver(tracked_row(f"2020-01-0{day} 10:00:00"))
    for months_old, file in enumerate(tmp_path.glob("tracked/*.parquet")):
        os.utime(file, (0, time.time() - months_old * 30 * 86_400))
    inputs = Inputs(spark, tracked_path=str(tmp_path / "tracked"))
    assert replay(LastSeen(spark, str(tmp_path / "job")), inputs).first().flights == 6
    assert len(list(tmp_path.glob("job/tables/batch=*"))) == 3
