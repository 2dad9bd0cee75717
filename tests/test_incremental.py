from dataclasses import replace

from skylull.operators.calendar import Calendar
from skylull.operators.cleaning import clean_tracked
from skylull.operators.parsing import parse_tracked
from skylull.plans.incremental import (
    CleanTrackedFlights,
    CurrentFiledFlights,
    MonthlyRouteCounts,
)
from skylull.plans.intake import quarantine_filed
from skylull.plans.restatement import RestatedFlights
from tests.support.comparison import at, collect_sorted
from tests.support.failures import stopped_at
from tests.support.flights import (
    LOCKDOWNS,
    filed_row,
    raw_filed,
    raw_tracked,
    scope,
    tracked_row,
)

MARCH = "raw/flightlist_20200301_20200331.csv"
APRIL = "raw/flightlist_20200401_20200430.csv"
TRACKED = [
    tracked_row("2020-03-20 10:00:00", source_path=MARCH),
    tracked_row("2020-03-20 10:00:00", source_path=MARCH),
    tracked_row("2020-04-01 00:00:00", source_path=APRIL),
    tracked_row("2020-03-31 23:59:59", source_path=APRIL),
    tracked_row("2020-02-01 10:00:00", source_path=APRIL),
    tracked_row(None, origin="KJFK"),
]


def test_upsert_keeps_latest_delivery_regardless_of_merge_order(spark, tmp_path):
    june_df = raw_filed(spark, filed_row(1), filed_row(2), filed_row(2))
    july_df = raw_filed(
        spark, filed_row(1, ades=None, source_path="raw/Flights_2019_07.csv")
    )
    table = CurrentFiledFlights(spark, str(tmp_path))
    table.merge(july_df)
    with stopped_at("1"):
        table.merge(june_df)
    assert table.read().count() == 1
    table.merge(june_df)
    table.merge(june_df)
    assert collect_sorted(table.read().select("flight_id", "destination")) == [
        (1, None),
        (2, "EGLL"),
    ]


def test_loads_each_file_exactly_once(spark, tmp_path):
    raw_df = raw_tracked(spark, *TRACKED)
    table = CleanTrackedFlights(spark, str(tmp_path))
    table.load(raw_tracked(spark, *TRACKED[:2]), scope(spark), LOCKDOWNS)
    for published in (False, True):
        with stopped_at("1", published=published):
            table.load(raw_df, scope(spark), LOCKDOWNS)
    table.load(raw_df, scope(spark), LOCKDOWNS)

    assert collect_sorted(table.read()) == collect_sorted(
        clean_tracked(raw_df, scope(spark), LOCKDOWNS)
    )
    assert collect_sorted(table.loaded_files()) == [
        (MARCH, 2, 2, at("2020-03-20 10:00"), at("2020-03-20 10:00")),
        (APRIL, 3, 3, at("2020-02-01 10:00"), at("2020-04-01")),
        ("raw/undated.csv", 1, 0, None, None),
    ]


def test_late_rows_are_merged_into_event_month_exactly_once(spark, tmp_path):
    tracked_df = parse_tracked(raw_tracked(spark, *TRACKED))
    report = MonthlyRouteCounts(spark, str(tmp_path))
    report.merge_timely_rows(tracked_df)
    with stopped_at("1"):
        report.merge_late_rows(tracked_df)
    report.merge_late_rows(tracked_df)
    report.merge_late_rows(tracked_df)
    assert [row[3:] for row in collect_sorted(report.read())] == [
        (2, 1, 1, "inserted"),
        (3, 3, 1, "updated"),
        (4, 1, 0, "unchanged"),
    ]


def test_restatement_counts_duplicates_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    raw_df = raw_tracked(
        spark, *TRACKED[:2], tracked_row(), tracked_row(None, destination="LEMD")
    )
    new_scope = scope(spark)
    table = RestatedFlights(spark, str(tmp_path))
    old_scope = replace(new_scope, regions=new_scope.regions.where("icao <> 'LE'"))
    table.restate(raw_df, old_scope, Calendar([]))
    with stopped_at("1"):
        table.restate(raw_df, new_scope, LOCKDOWNS)
    assert collect_sorted(table.restate(raw_df, new_scope, LOCKDOWNS)) == [
        ("EHAM", "EGLL", 2020, 3, 2, 2, 2, 2),
        ("EHAM", "LEMD", None, None, 0, 1, 0, 1),
    ]
    assert collect_sorted(table.restate(raw_df, new_scope, LOCKDOWNS)) == []
    assert collect_sorted(table.read()) == collect_sorted(
        clean_tracked(raw_df, new_scope, LOCKDOWNS)
    )
    assert [
        len(list(batch.glob("*/part=*"))) for batch in tmp_path.glob("batch=*")
    ] == [2, 2]


def test_quarantine_parses_valid_rows_and_preserves_raw_invalid_rows(spark, tmp_path):
    invalid_row = filed_row(
        2, adep="eham", ac_type=None, filed_arrival_time="", actual_arrival_time=None
    )
    result = quarantine_filed(
        raw_filed(spark, filed_row(1), invalid_row, invalid_row), str(tmp_path / "out")
    )
    valid_df = result.accepted.select("flight_id", "filed_arrival")
    assert collect_sorted(valid_df) == [(1, at("2019-06-01 11:00"))]
    reasons = "missing_code,malformed_airport,missing_time,unreadable_time"
    assert (
        collect_sorted(result.rejected)
        == [(*collect_sorted(raw_filed(spark, invalid_row))[0], reasons)] * 2
    )
