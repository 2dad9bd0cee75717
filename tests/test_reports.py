"""Tests for the study reports, on datasets small enough to verify by hand."""

from datetime import date

import pytest

from skylull import Study
from skylull.analyses import delay_reports
from skylull.analyses.route_traffic import RouteTraffic
from skylull.operators.cleaning import CLEAN_TRACKED_SCHEMA, clean_filed
from skylull.plans.cleaning import load_clean_filed
from skylull.plans.delay_reports import store_delay_report
from skylull.plans.traffic_reports import load_duration_series, traffic_reports
from tests.support.comparison import at, make_df, collect_sorted
from tests.support.flights import csv_lines, filed_row, raw_filed, scope, write_files

FLIGHTS = [
    ("EGLL", "2020-03-10", 3000, ""),
    ("EGLL", "2020-03-10", 4200, None),
    ("EGLL", "2020-03-20", 64800, "spring"),
    ("EGLL", "2020-04-02", 3600, "spring"),
    ("EGLL", "2020-04-03", 3600, "spring"),
    ("LFPG", "2020-02-01", 2400, ""),
    ("LFPG", "2020-04-01", None, "spring"),
    ("LEMD", "2020-02-01", 9000, ""),
]


@pytest.fixture(scope="module")
def flights(spark) -> RouteTraffic:
    rows = [
        ("EHAM", destination, seconds, "B738", at(f"{day} 12:00"), "", True, lockdown)
        for destination, day, seconds, lockdown in FLIGHTS
    ]
    return RouteTraffic.of(make_df(spark, CLEAN_TRACKED_SCHEMA, rows))


@pytest.fixture(scope="module", params=["per flight", "per day"])
def traffic(request, flights) -> RouteTraffic:
    return flights if request.param == "per flight" else flights.summarised()


@pytest.fixture(scope="module")
def delayed(spark):
    times = [
        ("10:00", "11:00"),
        ("10:10", "11:10"),
        ("09:55", "10:50"),
        ("10:20", None),
    ]
    rows = [
        filed_row(
            actual_off_block_time=f"01-06-2019 {departure}:00",
            actual_arrival_time=arrival and f"01-06-2019 {arrival}:00",
        )
        for departure, arrival in times
    ]
    return clean_filed(raw_filed(spark, *rows), scope(spark))


def collect_by_destination(report_df) -> list[tuple]:
    return collect_sorted(report_df.drop("origin"))


def test_route_counts_and_daily_and_monthly_extremes(traffic):
    assert collect_by_destination(traffic.route_counts()) == [
        ("EGLL", 5),
        ("LEMD", 1),
        ("LFPG", 2),
    ]
    assert collect_by_destination(traffic.daily_count_extremes())[0] == (
        "EGLL",
        2020,
        3,
        1,
        2,
    )
    assert collect_by_destination(traffic.monthly_count_extremes())[::2] == [
        ("EGLL", 2, 3, date(2020, 4, 1), date(2020, 3, 1)),
        ("LFPG", 1, 1, date(2020, 2, 1), date(2020, 2, 1)),
    ]


def test_duration_cap_applies_only_to_monthly_mean(traffic):
    means_df = traffic.monthly_mean_durations([("EHAM", "EGLL"), ("EHRD", "LEMD")])
    assert collect_by_destination(means_df) == [
        ("EGLL", 2020, 3, 3600),
        ("EGLL", 2020, 4, 3600),
    ]
    assert collect_by_destination(traffic.monthly_duration_extremes())[0] == (
        "EGLL",
        2020,
        3,
        3000,
        64800,
    )


def test_comparisons_keep_routes_with_both_lockdown_and_non_lockdown_flights(traffic):
    assert collect_by_destination(traffic.lockdown_flights_by_month()) == [
        ("EGLL", 2020, 3, 1, 2)
    ]
    assert collect_by_destination(traffic.lockdown_flights_by_route()) == [
        ("EGLL", 1.5, 2),
        ("LFPG", 1, 1),
    ]
    assert collect_by_destination(traffic.lockdown_durations()) == [
        ("EGLL", 24000, 3600),
        ("LFPG", None, 2400),
    ]


def test_origin_report_writes_one_directory_per_origin_and_supports_append(
    flights, tmp_path
):
    report = traffic_reports(Study(report_origins=("EHAM", "EHGG")))[
        "origin_monthly_counts"
    ]
    initial_rows = collect_sorted(report.store(flights, str(tmp_path)))
    assert {path.name for path in tmp_path.iterdir()} == {
        "flight_count_EHAM",
        "flight_count_EHGG",
    }
    (header_only_csv,) = tmp_path.glob("flight_count_EHGG/*.csv")
    assert csv_lines(header_only_csv) == [
        ["origin", "destination", "year", "month", "count"]
    ]

    with pytest.raises(FileExistsError):
        report.store(flights, str(tmp_path))
    assert collect_sorted(report.store(flights, str(tmp_path), append=True)) == sorted(
        initial_rows * 2
    )


def test_single_table_report_supports_append(flights, tmp_path):
    report = traffic_reports()["route_flight_counts"]
    initial_rows = collect_sorted(report.store(flights, str(tmp_path)))
    assert collect_sorted(report.store(flights, str(tmp_path), append=True)) == sorted(
        initial_rows * 2
    )


def test_duration_series_loads_only_hub_means_in_date_order(spark, flights, tmp_path):
    report_names = (
        "hub_monthly_avg_duration",
        "lockdown_duration_comparison",
        "origin_monthly_counts",
    )
    for name in report_names:
        traffic_reports()[name].store(flights, str(tmp_path))
    assert [
        tuple(row) for row in load_duration_series(spark, str(tmp_path)).collect()
    ] == [
        ("avg_timedif_EHAM_EGLL", "EHAM", "EGLL", date(2020, 3, 1), 60, 1),
        ("avg_timedif_EHAM_EGLL", "EHAM", "EGLL", date(2020, 4, 1), 60, 2),
        ("avg_timedif_EHAM_LEMD", "EHAM", "LEMD", date(2020, 2, 1), 150, 1),
        ("avg_timedif_EHAM_LFPG", "EHAM", "LFPG", date(2020, 2, 1), 40, 1),
    ]


def test_loads_tables_with_alternate_column_names(spark, tmp_path):
    sample_files = {
        "results/avg_timedif_EHAM_EGLL.csv": (
            "origin,destination,year(firstseen),month(firstseen),avg_time_difference\n"
            "EHAM,EGLL,2020,3,90.0\n"
        ),
        "clean/_SUCCESS": "",
        "clean/part-0.csv": (
            "ADEP,ADES,filed_time_difference,AC Type,actual_departure,filename,is_during_covid,"
            "delay_departure,delay_arrival\n"
            "EHAM,EGLL,3600,B738,2020-03-20T11:00:00.000+01:00,,true,60,\n"
        ),
    }
    root = write_files(tmp_path, sample_files)
    assert collect_sorted(load_duration_series(spark, f"{root}/results")) == [
        ("avg_timedif_EHAM_EGLL", "EHAM", "EGLL", date(2020, 3, 1), 1.5, 1)
    ]
    clean_df = load_clean_filed(spark, f"{root}/clean")
    selected_df = clean_df.select("typecode", "actual_departure", "filename")
    assert collect_sorted(selected_df) == [("B738", at("2020-03-20 10:00"), "")]


def test_delay_means_ignore_nulls_per_column(delayed):
    assert collect_sorted(
        delay_reports.compute_yearly_delays(delayed, delay_reports.BY_AIRCRAFT)
    ) == [("B738", False, 2019, 375, 0, 100, 3600, 3700)]


def test_elapsed_time_subtracts_departure_delay(delayed):
    assert collect_sorted(delay_reports.compute_elapsed_durations(delayed)) == [
        ("EHAM", "EGLL", False, 2019, 3, 3600, 3500, 3700)
    ]


def test_delay_report_can_write_only_non_covid_period(delayed, tmp_path):
    store_delay_report(
        delayed, str(tmp_path), delay_reports.BY_ORIGIN, during_covid=False
    )
    (file,) = tmp_path.glob("*/*.csv")
    assert file.parent.name == "departurenocovid"
    assert csv_lines(file) == [
        ["origin", "year", *delay_reports.DELAY_MEANS],
        ["EHAM", "2019", "375.0", "0.0", "100.0"],
    ]
