"""Tests for labelling rows using calendars of any size. All periods are synthetic."""

import random
import re
from datetime import date, datetime, time, timedelta

import pytest

from skylull.functions.periods import Period, BoundaryMode
from skylull.operators.calendar import Calendar
from skylull.operators.cleaning import label_lockdowns
from skylull.sources.lookups import read_calendar
from tests.support.comparison import at, make_df, sort_rows, collect_sorted
from tests.support.flights import LOCKDOWNS, write_files

FIRST_DAY = date(2000, 1, 1)
DAYS = [FIRST_DAY + timedelta(days=offset) for offset in range(-20, 9100, 7)]


@pytest.fixture(scope="module")
def long_calendar(spark, tmp_path_factory) -> Calendar:
    """Build 1,000 periods, including overlapping, adjacent, disjoint, zero-length and inverted ones."""
    rng = random.Random(0)
    lines = ["lockdown_name,start_date,end_date"]
    for i in range(1000):
        start = FIRST_DAY + timedelta(days=rng.randrange(9000))
        end = start + timedelta(days=rng.randrange(-1, 25))
        lines.append(f"p{i},{start:%d/%m/%Y},{end:%d/%m/%Y}")
    calendar_dir = write_files(
        tmp_path_factory.mktemp("calendar"), {"periods.csv": "\n".join(lines)}
    )
    return read_calendar(spark, f"{calendar_dir}/periods.csv")


def test_large_calendar_labels_rows_with_same_plan_as_small_calendar(
    spark, long_calendar
):
    timestamps = [
        datetime.combine(day, time_of_day)
        for day in DAYS
        for time_of_day in (time.min, time(0, 0, 1))
    ]
    flights_df = make_df(spark, "t timestamp", zip(timestamps))
    expected = []
    for timestamp in timestamps:
        day, is_midnight = timestamp.date(), timestamp.time() == time.min
        names = [
            p.name
            for p in long_calendar
            if p.start <= day < p.end + timedelta(is_midnight)
        ]
        expected += [(timestamp, name) for name in names or [""]]
    labelled_df, baseline_df = (
        label_lockdowns(flights_df, calendar, "t")
        for calendar in (long_calendar, LOCKDOWNS)
    )
    plans = [
        str(df._jdf.queryExecution().sparkPlan()) for df in (labelled_df, baseline_df)
    ]
    assert len({re.sub(r"\d+", "", plan) for plan in plans}) == 1
    assert "BroadcastHashJoin" in plans[0]
    assert collect_sorted(labelled_df) == sort_rows(expected)


def test_whole_day_label_uses_latest_starting_period(spark, long_calendar):
    days_df = make_df(spark, "d date", zip(DAYS))
    labelled_df = label_lockdowns(
        days_df, long_calendar.latest(), "d", BoundaryMode.WHOLE_DAYS
    )
    assert collect_sorted(labelled_df) == [
        (day, ["", *(p.name for p in long_calendar if p.start <= day <= p.end)][-1])
        for day in DAYS
    ]


def test_covered_days_are_flagged_and_counted_once(spark, long_calendar):
    covered = {
        n for p in long_calendar for n in range(p.start.toordinal(), p.end.toordinal())
    }
    date_ranges = [(day, day + timedelta(days=i % 400)) for i, day in enumerate(DAYS)]
    df = make_df(spark, "a date, b date", date_ranges)
    df = long_calendar.flag(df, "in", "a", BoundaryMode.COVERED_DAYS)
    assert collect_sorted(long_calendar.count_covered_days(df, "days", "a", "b")) == [
        (
            a,
            b,
            a.toordinal() in covered,
            len(covered & {*range(a.toordinal(), b.toordinal() + 1)}),
        )
        for a, b in date_ranges
    ]


def test_merges_adjacent_periods_and_drops_inverted_periods():
    inverted = Period("backward", date(2022, 2, 1), date(2022, 1, 1))
    assert [
        (period.start, period.end)
        for period in Calendar([*LOCKDOWNS, inverted]).merged()
    ] == [
        (date(2020, 3, 15), date(2020, 5, 11)),
        (date(2020, 12, 15), date(2021, 6, 26)),
    ]


def test_empty_calendar_matches_no_rows(spark):
    empty_calendar = Calendar([])
    df = make_df(spark, "t timestamp, d date", [(at("2020-04-01"), date(2020, 4, 1))])
    df = label_lockdowns(
        empty_calendar.flag(df, "in", "t"), empty_calendar.latest(), "t"
    )
    df = empty_calendar.count_covered_days(df, "days", "d", "d").withColumn(
        "all", empty_calendar.as_array()
    )
    assert collect_sorted(df.drop("t", "d")) == [(False, "", 0, [])]
