"""Tests for merging sightings into tracks and matching them to flight plans, on synthetic data."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    lit,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
)

from skylull.analyses import register
from skylull.operators.versions import get_latest_versions
from skylull.sources.scratch import materialize
from tests.support.comparison import make_df, sort_rows, collect_sorted
from tests.support.scans import collect_stage_metrics

HOUR = 3600


def make_tracked_df(spark, rows):
    code_fields = "registration string, origin string, destination string"
    df = spark.createDataFrame(
        rows, f"icao24 string, firstseen long, lastseen long, {code_fields}"
    )
    return df.withColumns(
        {column: timestamp_seconds(column) for column in ("firstseen", "lastseen")}
    )


def make_filed_df(spark, rows):
    code_fields = "registration string, origin string, destination string"
    df = make_df(spark, f"flight_id long, actual_departure long, {code_fields}", rows)
    return df.withColumn("actual_departure", timestamp_seconds("actual_departure"))


def register_rows(tracked_df, plans_df):
    epoch_columns = {
        column: unix_seconds(column) for column in ("firstseen", "lastseen")
    }
    return collect_sorted(
        register.build_flight_register(tracked_df, plans_df).withColumns(epoch_columns)
    )


def commonest(values):
    counts = Counter(value for value in values if value is not None)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def test_same_day_sightings_are_merged_before_materialization(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(register, "materialize", materialize_spy)
    starts = [hour * HOUR + second for hour in range(5) for second in range(20)]
    tracked_df = make_tracked_df(
        spark, [("aaaaaa", ts, ts + 60, "QQ-AAA", "EHAM", "EGLL") for ts in starts]
    )
    assert [
        track.sightings
        for track in register.merge_overlapping_sightings(tracked_df).collect()
    ] == [20] * 5
    assert sum(df.count() for df in materialized_dfs) == 5


def test_merged_tracks_match_sequential_interval_merge(spark):
    rng, rows = random.Random(5), []
    for aircraft, max_hours in (("aaaaaa", 1), ("bbbbbb", 4), ("cccccc", 17)):
        for _ in range(200):
            start = rng.randrange(-48, 400) * HOUR
            end = start + rng.randint(1, max_hours) * HOUR
            codes = rng.choices([None, "A", "B", "C"], k=3)
            rows += [(aircraft, start, end, *codes)] * rng.randint(1, 3)

    groups, max_end_by_aircraft = [], {}
    for aircraft, start, end, *codes in sorted(rows, key=lambda row: row[:2]):
        if start >= max_end_by_aircraft.get(aircraft, start):
            groups.append([])
        groups[-1].append((aircraft, start, end, *codes))
        max_end_by_aircraft[aircraft] = max(end, max_end_by_aircraft.get(aircraft, end))
    expected = Counter()
    for group in groups:
        aircraft, starts, ends, *codes = zip(*group)
        expected[
            (aircraft[0], starts[0], max(ends), len(group), *map(commonest, codes))
        ] += 1
    assert (
        Counter(
            map(
                tuple,
                register.merge_overlapping_sightings(
                    make_tracked_df(spark, rows)
                ).collect(),
            )
        )
        == expected
    )


def test_track_plan_pairs_match_brute_force_result(spark):
    rng = random.Random(7)
    registrations = [None, "", *(f"QQ-{number}" for number in range(12))]

    def sample_time_near_midnight():
        """Sample in 15-minute steps to produce many ties, including at the match tolerance."""
        quarter_hours = rng.randint(-2, 8) * 96 + rng.randint(-7, 7)
        return quarter_hours * 900 + rng.choice([0, 0, 0, 1])

    tracks, plans = [], []
    for number in rng.sample(range(1000), 800):
        start = sample_time_near_midnight()
        departure = sample_time_near_midnight() if number % 20 else None
        tracked_registration, filed_registration = rng.choices(registrations, k=2)
        tracks.append(
            (f"{number:06x}", start, start + 60, tracked_registration, "EHAM", None)
        )
        plans.append(
            (
                number - 500,
                departure,
                filed_registration,
                *rng.choices([None, "LFPG"], k=2),
            )
        )

    candidates = sorted(
        (abs(track[1] - plan[1]), plan[0], track[1], track[0], track, plan)
        for track in tracks
        for plan in plans
        if None not in plan[1:3]
        and track[3] == plan[2]
        and abs(track[1] - plan[1]) <= 1800
    )
    nearest = {}
    for *_, track, plan in candidates:
        nearest.setdefault(track, plan)
        nearest.setdefault(plan, track)
    mutual_matches = {
        record: match for record, match in nearest.items() if nearest[match] == record
    }
    expected = [
        (None, None, p[0], None, None, *p[3:]) for p in plans if p not in mutual_matches
    ]
    for track in tracks:
        flight_id, _, _, origin, destination = mutual_matches.get(track, [None] * 5)
        expected.append(
            (*track[:2], flight_id, track[2], 1, origin or "EHAM", destination)
        )
    assert register_rows(
        make_tracked_df(spark, tracks), make_filed_df(spark, plans)
    ) == sort_rows(expected)


def test_register_handles_duplicates_and_null_keys(spark):
    sighting = ("aaaaaa", 0, 60, "QQ-AAA", "EHAM", "")
    plan = (1, 30, "QQ-AAA", None, "EGLL")
    tracked_df = make_tracked_df(
        spark, [sighting, sighting, (None, *sighting[1:]), ("bbbbbb", *[None] * 5)]
    )
    filed_df = make_filed_df(spark, [plan, plan, (2, *[None] * 4)]).withColumn(
        "source_path", lit("a")
    )
    null_id_df = make_filed_df(
        spark, [(None, 0, "QQ-AAA", "EHRD", None), (None, *plan[1:])]
    )
    plans_df = get_latest_versions(filed_df).drop("source_path").union(null_id_df)
    assert register_rows(tracked_df, plans_df) == [
        (None, None, None, None, None, None, "EGLL"),
        (None, None, None, None, None, "EHRD", None),
        (None, None, 2, None, None, None, None),
        ("aaaaaa", 0, 1, 60, 2, "EHAM", "EGLL"),
    ]


@pytest.mark.parametrize(("tracks", "plans"), [(0, 0), (1, 0), (0, 1)])
def test_register_handles_empty_feeds(tracks, plans, spark):
    tracked_df = make_tracked_df(
        spark, [("aaaaaa", 0, 60, "QQ-AAA", "EHAM", "EGLL")] * tracks
    )
    plans_df = make_filed_df(spark, [(1, 0, "QQ-AAA", "EHAM", "EGLL")] * plans)
    assert register_rows(tracked_df, plans_df) == (
        [("aaaaaa", 0, None, 60, 1, "EHAM", "EGLL")] * tracks
        + [(None, None, 1, None, None, "EHAM", "EGLL")] * plans
    )


def test_materialized_tracks_and_plans_are_scanned_only_to_match_and_join(spark):
    session = spark.newSession()
    session.conf.set("parquet.page.row.count.limit", 100)
    # Every fiftieth track crosses midnight.
    starts = [(day * 24 + (12 if day % 50 else 0)) * HOUR for day in range(5000)]
    tracked_df = make_tracked_df(
        session, [("aaaaaa", ts - 60, ts + 60, "Q", "EHAM", "EGLL") for ts in starts]
    )
    plans_df = make_filed_df(session, [(ts, ts, "Q", "EHAM", "EGLL") for ts in starts])
    stages = collect_stage_metrics(session, lambda: register_rows(tracked_df, plans_df))
    # Tracks and plans are each read twice, and the matched pairs once.
    assert sum(stage.inputRecords() for stage in stages) / len(starts) == pytest.approx(
        5, abs=0.1
    )


@pytest.mark.parametrize(
    ("registration", "step"),
    [("QQ-AAA", HOUR), ("QQ-AAA", 0), ("QQ-AAA", None), (None, 0)],
)
def test_placeholder_or_null_key_does_not_skew_partitions(registration, step, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [
        (flight_id, step and flight_id * step, registration, None, None)
        for flight_id in range(4000)
    ]
    register_df = register.build_flight_register(
        make_tracked_df(session, []), make_filed_df(session, rows)
    )
    partition_sizes = [
        count
        for _, count in collect_sorted(
            register_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000


def test_unmatched_plans_are_excluded_from_track_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tracked_df = make_tracked_df(session, [("aaaaaa", 0, 60, "QQ-AAA", "EHAM", "EGLL")])
    plans_df = make_filed_df(
        session, [(hour, hour * HOUR, "QQ-AAA", None, None) for hour in range(500)]
    )
    register_df = register.build_flight_register(tracked_df, plans_df)
    rows = []
    stages = collect_stage_metrics(session, lambda: rows.extend(register_df.collect()))
    assert len(rows) == 500
    assert sum(stage.shuffleWriteRecords() for stage in stages) == 2
