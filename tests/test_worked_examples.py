"""Tests for the analyses, on small synthetic datasets with hand-calculated expected results."""

from datetime import date

from skylull.analyses import fleet, markets, network, punctuality, reconciliation
from skylull.analyses.register import build_flight_register
from skylull.operators.cleaning import CLEAN_FILED_SCHEMA
from skylull.operators.parsing import parse_filed, parse_tracked
from tests.support.comparison import at, make_df, collect_sorted
from tests.support.flights import (
    LOCKDOWNS,
    filed_row,
    raw_filed,
    raw_tracked,
    scope,
    tracked_row,
)


def make_tracked_df(spark, *rows: dict):
    return parse_tracked(raw_tracked(spark, *rows))


def make_filed_df(spark, *rows: dict):
    return parse_filed(raw_filed(spark, *rows))


def sighting(first_seen: str, last_seen: str, **overrides) -> dict:
    """Build a tracked row in June 2019 from times formatted as "DD HH:MM:SS"."""
    return tracked_row(
        f"2019-06-{first_seen}", lastseen=f"2019-06-{last_seen}", **overrides
    )


def plan(flight_id: int, departure: str, **overrides) -> dict:
    timestamp = departure.replace(" ", "-06-2019 ")
    off_block_times = {
        "filed_off_block_time": timestamp,
        "actual_off_block_time": timestamp,
    }
    return filed_row(flight_id, **(off_block_times | overrides))


def test_delay_decomposition_sums_to_total_change(spark):
    before_covid = at("2019-06-01")
    during_covid = at("2020-06-01")
    flights = [
        ("EHAM", "EGLL", before_covid, 100),
        ("EHAM", "LEMD", before_covid, 300),
        ("EHAM", "EGLL", during_covid, 40),
        ("EHRD", "EGLL", before_covid, 60),
        ("EHRD", "LEMD", during_covid, 600),
    ]
    columns = ("origin", "destination", "actual_departure", "delay_arrival")
    clean_df = make_df(
        spark, CLEAN_FILED_SCHEMA, [dict(zip(columns, flight)) for flight in flights]
    )
    assert collect_sorted(punctuality.decompose_delay_change(clean_df)) == [
        ("EHAM", 200, 40, -60, -100),
        ("EHRD", 60, 600, 0, 540),
    ]


def test_lockdown_spanning_new_year_is_compared_to_start_and_end_of_base_year(spark):
    hours_by_day = {
        "2020-12-20": 1,
        "2019-12-15": 2,
        "2019-01-05": 4,
        "2019-12-14": 1,
        "2019-02-01": 20,
    }
    flights = [
        tracked_row(f"{day} 00:00:00", lastseen=f"{day} {hour:02d}:00:00")
        for day, hour in hours_by_day.items()
    ]
    comparison_df = markets.compare_lockdowns_to_base_year(
        make_tracked_df(spark, *flights), scope(spark), LOCKDOWNS
    )
    assert collect_sorted(comparison_df) == [
        ("winter", "Britain", 1, 3600, 3, 10_800, 1 / 3)
    ]


def test_plan_matches_nearest_sighting_and_prefers_earlier_on_tie(spark):
    tracked_df = make_tracked_df(
        spark,
        sighting("01 23:55:00", "02 00:55:00"),
        sighting("02 00:15:00", "02 02:15:00"),
        sighting("02 00:05:00", "02 01:00:00", registration="QQ-BBB"),
    )
    plans_df = make_filed_df(
        spark, plan(1, "02 00:05:00"), plan(2, "02 00:45:00"), plan(3, "02 00:45:01")
    )
    assert collect_sorted(
        reconciliation.match_nearest_sightings(plans_df, tracked_df)
    ) == [
        (1, at("2019-06-01 23:55"), -600, 3600),
        (2, at("2019-06-02 00:15"), -1800, 7200),
        (3, None, None, None),
    ]


def test_connections_respect_transfer_window_and_exclude_return_flights(spark):
    arrival = plan(1, "01 21:00:00", adep="LEMD", ades="EHAM")
    arrival["filed_arrival_time"] = "01-06-2019 23:00:00"
    departures = ("01 23:44:59", "01 23:45:00", "02 02:00:00", "02 02:00:01")
    onward_plans = [
        plan(flight_id, departure) for flight_id, departure in enumerate(departures, 2)
    ]
    flights_df = make_filed_df(
        spark, arrival, *onward_plans, plan(9, "02 00:30:00", ades="LEMD")
    )
    assert collect_sorted(network.count_onward_connections(flights_df)) == [
        ("EGLL", 2019, 6, 4, 0, 0),
        ("EHAM", 2019, 6, 1, 2, 1),
        ("LEMD", 2019, 6, 1, 0, 0),
    ]


def test_congestion_counts_other_departures_within_half_an_hour(spark):
    flights_df = make_filed_df(
        spark,
        plan(1, "01 23:45:00", actual_off_block_time="01-06-2019 23:55:00"),
        plan(2, "01 23:45:00"),
        plan(3, "02 00:15:00", actual_off_block_time=None),
        plan(4, "02 00:45:01"),
        plan(5, "01 23:45:00", adep="EHRD"),
    )
    assert collect_sorted(punctuality.compute_delay_by_congestion(flights_df)) == [
        ("EHAM", 0, 1, 0),
        ("EHAM", 2, 3, 300),
        ("EHRD", 0, 1, 0),
    ]


def test_peak_airborne_counts_overnight_flights_but_not_duplicates_or_adjacent_intervals(
    spark,
):
    tracked_df = make_tracked_df(
        spark,
        *[sighting("01 22:00:00", "02 01:00:00")] * 2,
        sighting("01 23:00:00", "02 00:30:00", icao24=None),
        sighting("02 00:30:00", "02 03:00:00", icao24="bbbbbb"),
    )
    assert collect_sorted(fleet.peak_airborne(tracked_df)) == [
        (date(2019, 6, 1), 2, at("2019-06-01 23:00")),
        (date(2019, 6, 2), 2, at("2019-06-02 00:00")),
    ]


def test_missing_airport_is_imputed_from_adjacent_flight_within_one_day(spark):
    tracked_df = make_tracked_df(
        spark,
        tracked_row("2019-06-01 10:00:00", destination="LFPG"),
        tracked_row("2019-06-02 10:00:00", origin=None, destination=None),
        tracked_row("2019-06-03 10:00:01", origin="LEMD"),
    )
    assert collect_sorted(reconciliation.impute_missing_airports(tracked_df)) == [
        ("aaaaaa", at("2019-06-02 10:00"), "LFPG", None, True, False)
    ]


def test_track_spans_multiple_days_and_requires_mutual_nearest_match(spark):
    tracked_df = make_tracked_df(
        spark,
        sighting("01 23:50:00", "02 15:00:00", origin="EHRD"),
        sighting("02 14:00:00", "03 07:00:00", origin="EHRD", destination=None),
        sighting("03 06:00:00", "03 09:00:00.7", registration="QQ-BBB"),
        sighting("03 09:00:00.2", "03 10:00:00", origin="EHGG"),
    )
    plans_df = make_filed_df(
        spark,
        plan(7, "02 00:00:00", adep=None, ades="LEMD"),
        plan(8, "01 23:40:00"),
        plan(9, "03 09:30:01"),
    )
    assert collect_sorted(build_flight_register(tracked_df, plans_df)) == [
        (None, None, 8, None, None, "EHAM", "EGLL"),
        (None, None, 9, None, None, "EHAM", "EGLL"),
        (
            "aaaaaa",
            at("2019-06-01 23:50"),
            7,
            at("2019-06-03 09:00"),
            3,
            "EHRD",
            "LEMD",
        ),
        (
            "aaaaaa",
            at("2019-06-03 09:00"),
            None,
            at("2019-06-03 10:00"),
            1,
            "EHGG",
            "EGLL",
        ),
    ]
