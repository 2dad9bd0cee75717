import bz2
import gzip
import zlib
from datetime import date

import pytest

from skylull import Inputs, Study
from skylull.operators.cleaning import clean_filed, clean_tracked, in_lockdown
from skylull.plans.cleaning import (
    load_clean_tracked,
    store_clean_filed,
    store_clean_tracked,
)
from tests.support.comparison import at, sort_rows, collect_sorted
from tests.support.flights import (
    LOCKDOWNS,
    csv_lines,
    filed_row,
    raw_filed,
    raw_tracked,
    scope,
    tracked_row,
    write_files,
)

CODES = ("origin", "destination", "typecode")
OUTCOME_CASES = [
    ("EHAM", "EGLL", "B738", "kept"),
    ("EHAM", "EGLL", "AN12", "kept"),
    ("EHAM", "EHVK", "B738", "kept"),
    ("EHAM", "EGLL", "B190", "too_few_seats"),
    ("EHAM", "EGLL", "NULL", "too_few_seats"),
    ("EHAM", "EGLL", "ZZZZ", "unknown_type"),
    ("EHVK", "EGLL", "B738", "excluded_origin"),
    ("EBBR", "EGLL", "B738", "foreign_origin"),
    ("eham", "EGLL", "B738", "foreign_origin"),
    ("EHAM", "EHAM", "B738", "round_trip"),
    ("EHAM", "GCLP", "B738", "unlisted_region"),
    (None, "EGLL", "B738", "missing_code"),
    ("EHAM", None, "B738", "missing_code"),
    ("EHAM", "EGLL", None, "missing_code"),
]

# Synthetic feed files and lookup tables in the same formats as the real ones.
CSV_INPUTS = {
    "regions.csv": "\ufeffICAO;Country\r\nEG;Britain\r\n",
    "aircraft.csv": '\ufeffCode;Model;Passengers\nB738;"The ""800""";189\n',
    "lockdowns.csv": "\ufefflockdown_name,start_date,end_date\nspring,15/03/2020,11/05/2020\n",
    "tracked/flightlist_20200301_20200331.csv": (
        "number,typecode,origin,destination,firstseen,lastseen,altitude\n"
        '"1,2",B738,EHAM,EGLL,2020-03-20 08:00:00+00:00,2020-03-20 09:00:00+00:00,0\n'
        ",B738,KJFK,EGLL,2020-03-20 08:00:00+00:00,2020-03-20 15:00:00+00:00,0\n"
    ),
    "tracked/_SUCCESS": "not flights",
    "filed/Flights_2020_03.csv": (
        '"ECTRL ID","ADES","ADEP","FILED OFF BLOCK TIME","FILED ARRIVAL TIME",'
        '"ACTUAL OFF BLOCK TIME","ACTUAL ARRIVAL TIME","AC Type","Actual Distance Flown (nm)"\n'
        '"7","EGLL","EHAM","20-03-2020 10:00:00","20-03-2020 11:00:00",'
        '"20-03-2020 10:10:00","20-03-2020 10:55:00","B738","210"\n'
    ),
}


@pytest.fixture
def csv_inputs(spark, tmp_path) -> Inputs:
    root = write_files(tmp_path / "in", CSV_INPUTS)
    reordered_csv = b"lastseen,firstseen,destination,origin,typecode\r\nn/a,2019-01-01 00:00:00,EGLL,EHRD ,B738"
    (tmp_path / "in/tracked/extra.csv.gz").write_bytes(gzip.compress(reordered_csv))
    return Inputs(
        spark,
        tracked_path=f"{root}/tracked",
        filed_path=f"{root}/filed",
        regions_path=f"{root}/regions.csv",
        aircraft_path=f"{root}/aircraft.csv",
        lockdowns_path=f"{root}/lockdowns.csv",
    )


def test_flights_are_kept_or_rejected_by_first_failing_rule(spark):
    flights_df = raw_tracked(
        spark, *(dict(zip(CODES, case)) for case in OUTCOME_CASES)
    ).select(*CODES)
    assert collect_sorted(scope(spark).with_outcome(flights_df)) == sort_rows(
        OUTCOME_CASES
    )
    in_scope_rows = [case[:3] for case in OUTCOME_CASES if case[3] == "kept"]
    assert collect_sorted(scope(spark).keep(flights_df)) == sort_rows(in_scope_rows)


def test_scope_filter_uses_custom_study_config(spark):
    belgian_scope = scope(
        spark, Study(origin_prefix="EB", excluded_origins=(), min_seats=19)
    )
    flights_df = raw_tracked(
        spark, tracked_row(), tracked_row(origin="EBBR", typecode="B190")
    )
    assert collect_sorted(belgian_scope.keep(flights_df).select("origin")) == [
        ("EBBR",)
    ]


def test_periods_end_at_midnight_and_shared_boundary_matches_both(spark):
    expected = [
        (None, False, ""),
        ("2020-01-16 23:59:59", False, ""),
        ("2020-01-17 00:00:00", True, ""),
        ("2020-03-15 00:00:00", True, "spring"),
        ("2020-05-11 00:00:00", True, "spring"),
        ("2020-05-11 00:00:00.000001", True, ""),
        ("2021-04-28 00:00:00", True, "easing"),
        ("2021-04-28 00:00:00", True, "winter"),
        ("2021-04-28 12:00:00", True, "easing"),
        ("2022-05-30 00:00:00", True, ""),
        ("2022-05-30 12:00:00", False, ""),
    ]
    raw_df = raw_tracked(spark, *map(tracked_row, {case[0] for case in expected}))
    clean_df = clean_tracked(raw_df, scope(spark), LOCKDOWNS)
    assert collect_sorted(
        clean_df.select("firstseen", "is_during_covid", "lockdown_name")
    ) == [(time and at(time), *labels) for time, *labels in expected]


def test_whole_day_labels_include_end_date_and_select_one_lockdown(spark):
    times = (None, "2020-05-11 23:59:59", "2021-04-28 00:00:00", "2022-05-30 12:00:00")
    raw_df = raw_tracked(spark, *map(tracked_row, times))
    clean_df = clean_tracked(raw_df, scope(spark), LOCKDOWNS, whole_days=True)
    assert [
        row[-3:] for row in collect_sorted(clean_df.withColumn("locked", in_lockdown()))
    ] == [
        (False, "", False),
        (True, "spring", True),
        (True, "easing", True),
        (True, "", False),
    ]


def test_delays_are_signed_and_null_for_missing_timestamps(spark):
    early_flight = filed_row(
        actual_off_block_time="01-06-2019 09:55:00", actual_arrival_time="n/a"
    )
    clean_df = clean_filed(raw_filed(spark, early_flight), scope(spark))
    assert collect_sorted(clean_df) == [
        (
            "EHAM",
            "EGLL",
            3600,
            "B738",
            at("2019-06-01 09:55"),
            "2019_06",
            False,
            -300,
            None,
        )
    ]


def test_tracked_csv_is_read_by_column_name_and_output_is_not_overwritten(
    csv_inputs, tmp_path
):
    output_dir = tmp_path / "clean"
    store_clean_tracked(csv_inputs, str(output_dir))
    stored_df = load_clean_tracked(csv_inputs.spark, str(output_dir))
    assert collect_sorted(stored_df) == [
        (
            "EHAM",
            "EGLL",
            3600,
            "B738",
            at("2020-03-20 08:00"),
            "20200301_20200331",
            True,
            "spring",
        ),
        ("EHRD ", "EGLL", None, "B738", at("2019-01-01"), "", False, ""),
    ]
    assert all(
        csv_lines(part)[0] == stored_df.columns for part in output_dir.glob("*.csv")
    )
    with pytest.raises(FileExistsError):
        store_clean_tracked(csv_inputs, str(output_dir))


def test_filed_csv_is_read_by_source_column_name(csv_inputs, tmp_path):
    later_start_study = Study(covid_start=date(2021, 1, 1))
    stored_df = store_clean_filed(
        csv_inputs, str(tmp_path / "clean"), later_start_study
    )
    assert collect_sorted(stored_df) == [
        (
            "EHAM",
            "EGLL",
            3600,
            "B738",
            at("2020-03-20 10:10"),
            "2020_03",
            False,
            600,
            -300,
        )
    ]
    optional_cols_df = csv_inputs.raw_filed().select(
        "flight_id", "actual_distance_nm", "ac_operator"
    )
    assert collect_sorted(optional_cols_df) == [(7, 210.0, None)]


def test_irregular_headers_and_file_names_do_not_drop_rows(csv_inputs, tmp_path):
    header = "\ufeff\n,Origin,destination,typecode,firstseen,lastseen,ORIGIN,a.b\n"
    files = {
        "tracked/b [1] 50%.csv": f"{header}0,EHGG,EGLL,B738,,,XXXX,\n",
        "tracked/c.csv": "",
    }
    root = write_files(tmp_path / "in", files)
    flights = collect_sorted(csv_inputs.raw_tracked().select("origin", "source_path"))
    assert len(flights) == 4 and ("EHGG", f"{root}/tracked/b [1] 50%.csv") in flights


def test_missing_required_column_raises(csv_inputs, tmp_path):
    write_files(
        tmp_path / "in",
        {"tracked/short.csv": "origin,destination,firstseen,lastseen\n"},
    )
    with pytest.raises(ValueError, match="short.csv lacks the columns typecode"):
        csv_inputs.raw_tracked()


def test_reads_input_files_regardless_of_name_or_compression(spark, tmp_path):
    compressors = {".gz": gzip.compress, ".GZ": gzip.compress, ".bz2": bz2.compress}
    compressors[".deflate"] = zlib.compress
    names = ["a.csv", "b.CSV", "c", "_late.csv", ".h.csv.gz", "_more/d.txt"]
    names += [f"e.csv{suffix}" for suffix in compressors]
    (tmp_path / "_more").mkdir()
    for name in names:
        content = (
            f"origin,destination,typecode,firstseen,lastseen\n{name},,,,\n".encode()
        )
        (tmp_path / name).write_bytes(
            compressors.get((tmp_path / name).suffix, bytes)(content)
        )
    raw_df = Inputs(spark, tracked_path=str(tmp_path)).raw_tracked()
    expected = sorted((name, None, f"{tmp_path}/{name}") for name in names)
    assert (
        collect_sorted(raw_df.select("origin", "destination", "source_path"))
        == expected
    )


def test_reads_multi_line_values_when_enabled(spark, tmp_path):
    content = 'callsign,origin,destination,typecode,firstseen,lastseen\n"two\nlines",EHAM,,,,\n'
    inputs = Inputs(spark, write_files(tmp_path, {"a.csv": content}), multi_line=True)
    assert collect_sorted(inputs.raw_tracked().select("callsign", "origin")) == [
        ("two\nlines", "EHAM")
    ]


@pytest.mark.parametrize("name", ["notes.txt", "broken.csv.gz"])
def test_invalid_input_error_includes_file_name(spark, tmp_path, name):
    input_dir = write_files(
        tmp_path, {name: "made up, and neither flights nor compressed"}
    )
    with pytest.raises(Exception, match=f"{name} (lacks the columns|cannot be read)"):
        Inputs(spark, tracked_path=input_dir).raw_tracked()


def test_invalid_calendar_date_fails_before_writing(csv_inputs, tmp_path):
    calendar_csv = "lockdown_name,start_date,end_date\nspring,15/03/2020,31/04/2020\n"
    write_files(tmp_path / "in", {"lockdowns.csv": calendar_csv})
    with pytest.raises(Exception, match="unreadable calendar date: 31/04/2020"):
        store_clean_tracked(csv_inputs, str(tmp_path / "clean"))
    assert not (tmp_path / "clean").exists()
