"""Tests that incremental updates read and rewrite only the affected partitions."""

from datetime import timedelta

import pytest

from skylull.plans.incremental import CurrentFiledFlights
from skylull.sources import batches
from skylull.sources.batches import BatchFolder, KeyedTable, Ranges
from skylull.sources.feeds import FILED, TRACKED
from skylull.streaming.aircraft import Duties
from skylull.streaming.delays import MeanDelays
from skylull.streaming.flights import DistinctFlights, MatchedFlights
from tests.support.comparison import at, make_df, collect_sorted
from tests.support.flights import filed_row, raw_filed, tracked_row
from tests.support.streams import StreamInput, run_and_collect

MONTHS = [
    f"{2019 + month // 12}-{month % 12 + 1:02d}-10 10:00:00" for month in range(36)
]


@pytest.fixture
def partitions_read(monkeypatch) -> set[str]:
    """Record the committed partitions scanned by any table."""
    scanned = set()
    original_scan = batches._Table._scan

    def scan_spy(table, paths):
        paths = list(paths)
        scanned.update(path.rpartition("/")[2] for path in paths if "/batch=" in path)
        return original_scan(table, paths)

    monkeypatch.setattr(batches._Table, "_scan", scan_spy)
    return scanned


def upsert(table: KeyedTable, rows) -> None:
    with table.batches.commit() as batch:
        table.upsert(
            make_df(table.batches.spark, f"{table.schema}, removed boolean", rows),
            batch,
        )


def test_keyed_table_compaction_preserves_rows(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path))
    table = KeyedTable(folder, "t", "id string, n bigint", key=["id"], max_changes=2)
    changes = [
        ([("a", 1, False), (None, 1, False)], [(None, 1), ("a", 1)]),
        ([("a", 0, True), ("b", 2, False)], [(None, 1), ("b", 2)]),
        ([("b", 3, False)], [(None, 1), ("b", 3)]),
        ([("a", 4, False)], [(None, 1), ("a", 4), ("b", 3)]),
    ]
    assert collect_sorted(table.read()) == []
    for rows, expected in changes:
        upsert(table, rows)
        assert collect_sorted(table.read()) == expected
    with folder.commit() as batch:
        table.add(make_df(spark, "id string, n bigint", [(None, 10), ("c", 10)]), batch)
    assert collect_sorted(table.read()) == [(None, 11), ("a", 4), ("b", 3), ("c", 10)]
    assert len(list(tmp_path.glob("*/*/part=0"))) == 2 and not folder.unused()


def test_compacts_only_partition_over_threshold_and_keeps_previous_run_files(
    spark, tmp_path
):
    def open_table() -> KeyedTable:
        folder = BatchFolder(spark, str(tmp_path))
        return KeyedTable(
            folder, "t", "id int, n int", ["id"], 1, ranges=Ranges("id", 10)
        )

    upsert(open_table(), [(key, 0, False) for key in range(50)])
    table = open_table()
    for rows in ([(21, 1, False), (45, 1, False)], [(22, 2, False)], [(23, 3, True)]):
        upsert(table, rows)
    updated_values = {21: 1, 45: 1, 22: 2}
    assert collect_sorted(table.read()) == [
        (key, updated_values.get(key, 0)) for key in range(50) if key != 23
    ]
    assert [path.name for path in tmp_path.glob("*/t.whole/part=*")] == ["part=2"]
    assert table.batches.unused() == ["batch=0000000000/t/part=2"]


@pytest.mark.parametrize(
    ("kind", "rows"), [(DistinctFlights, 37), (Duties, 36), (MatchedFlights, 0)]
)
def test_late_row_does_not_scan_intermediate_partitions(
    kind, rows, spark, tmp_path, partitions_read
):
    feeds = {"filed": FILED, "tracked": TRACKED}
    sources = [StreamInput(spark, tmp_path / name, feeds[name]) for name in kind.reads]
    job = kind(spark, str(tmp_path / "job"))
    sources[-1].deliver(*map(tracked_row, MONTHS))
    run_and_collect(job, *sources)
    sources[-1].deliver(tracked_row(MONTHS[0]), tracked_row("2021-12-10 12:00:00"))
    partitions_read.clear()
    job.start(*(source.stream for source in sources)).awaitTermination()
    assert 2 <= len(partitions_read) <= 3
    assert job.read().count() == rows


def test_corrections_scan_only_affected_partitions(spark, tmp_path, partitions_read):
    flights = [filed_row(flight_id) for flight_id in range(0, 3000, 100)]
    corrections = [
        filed_row(flight_id, adep="EHRD", source_path="z") for flight_id in (100, 2900)
    ]
    table = CurrentFiledFlights(spark, str(tmp_path / "table"), partition_ids=100)
    job = MeanDelays(spark, str(tmp_path / "job"), partition_ids=100)
    source = StreamInput(spark, tmp_path / "filed", FILED)
    for rows in (flights, corrections):
        partitions_read.clear()
        table.merge(raw_filed(spark, *rows))
        source.deliver(*rows)
        mean_delays = run_and_collect(job, source)
    assert partitions_read - {"part=0"} == {"part=1", "part=29"}
    assert [(row[0], row[3]) for row in mean_delays] == [("EHAM", 28), ("EHRD", 2)]
    assert collect_sorted(table.read().groupBy("origin").count()) == [
        ("EHAM", 28),
        ("EHRD", 2),
    ]


def test_extends_duty_that_started_many_partitions_earlier(spark, tmp_path):
    job = Duties(spark, str(tmp_path / "job"), partition_days=1)
    source = StreamInput(spark, tmp_path / "tracked", TRACKED)
    times = [at("2020-01-01") + timedelta(hours=6 * step) for step in range(60)]
    for last_index, batch_times in (
        (3, times[:4]),
        (58, times[4:59]),
        (59, times[59:]),
    ):
        source.deliver(*(tracked_row(str(time)) for time in batch_times))
        assert run_and_collect(job, source) == [
            ("aaaaaa", times[0], times[last_index], last_index + 1, 0)
        ]
