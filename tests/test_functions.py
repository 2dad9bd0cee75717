"""Tests for column expressions using synthetic values, some deliberately malformed."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from skylull import Inputs, Study
from skylull.functions.geo import Position, great_circle_nm
from skylull.functions.times import (
    parse_filed_time,
    parse_tracked_time,
    seconds_between,
)
from tests.support.comparison import at, make_df, collect_sorted


def evaluate(spark, data_type: str, values, expression) -> dict:
    return dict(
        collect_sorted(
            make_df(spark, f"x {data_type}", [(v,) for v in values]).select(
                "x", expression
            )
        )
    )


def test_parse_tracked_time_accepts_fractions_and_offsets_but_not_partial_timestamps(
    spark,
):
    expected = {
        "2020-03-20 08:00:00": at("2020-03-20 08:00:00"),
        "2020-03-20 08:00:00+00:00": at("2020-03-20 08:00:00"),
        "2020-03-20 23:00:00.25-03:30": at("2020-03-21 02:30:00.250"),
        "2020-03-20 08:00:00+00:00 and more": None,
        "2020-03-20 08:00:00+99:00": None,
        "2021-02-29 08:00:00": None,
        "2020-03-20": None,
        "now": None,
        "": None,
    }
    assert evaluate(spark, "string", expected, parse_tracked_time("x")) == expected


def test_parse_filed_time_requires_exact_format(spark):
    expected = {
        "02-03-2020 08:00:01": at("2020-03-02 08:00:01"),
        "2-3-2020 08:00:01": None,
        "31-02-2020 08:00:00": None,
        "02-03-2020 24:00:00": None,
        "2020-03-02 08:00:00": None,
    }
    assert evaluate(spark, "string", expected, parse_filed_time("x")) == expected


def test_inputs_sets_session_time_zone_to_utc(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    Inputs(session)
    text = "2020-03-20 08:00:00+00:00"
    assert evaluate(session, "string", [text], parse_tracked_time("x")) == {
        text: at(text[:19])
    }


def test_seconds_between_truncates_timestamps_before_subtracting(spark):
    timestamps = [(at("2020-01-01 00:00:00.900"), at("2020-01-01 00:00:01.100"))]
    result_df = make_df(spark, "a timestamp, b timestamp", timestamps).select(
        seconds_between("a", "b")
    )
    assert collect_sorted(result_df) == [(1,)]


def test_antipodal_distance_is_half_earth_circumference(spark):
    distance = great_circle_nm(
        Position(col("x"), lit(0)), Position(-col("x"), lit(180))
    )
    distances = evaluate(spark, "double", [0.0, 8.0, 12.0, 90.0], distance)
    assert list(distances.values()) == pytest.approx([10807.28] * 4, abs=0.01)


def test_study_computes_duration_and_rejects_out_of_order_dates():
    assert (Study().month_count, Study().day_count) == (47, 1430)
    with pytest.raises(ValueError, match="covid_end"):
        Study(covid_end=date(2019, 1, 1))
