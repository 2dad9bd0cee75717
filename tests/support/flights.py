"""Builders for small test inputs. All flights and codes here are synthetic."""

import csv
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skylull import DEFAULT_STUDY, Study
from skylull.functions.periods import Period
from skylull.operators.calendar import Calendar
from skylull.operators.scope import ScopeFilter
from skylull.sources import feeds, lookups
from tests.support.comparison import make_df

LOCKDOWNS = Calendar(
    [
        Period("spring", date(2020, 3, 15), date(2020, 5, 11)),
        Period("winter", date(2020, 12, 15), date(2021, 4, 28)),
        Period("easing", date(2021, 4, 28), date(2021, 6, 26)),
    ]
)


def scope(spark: SparkSession, study: Study = DEFAULT_STUDY) -> ScopeFilter:
    regions = [
        ("EG", "Britain"),
        ("EH", "Netherlands"),
        ("LE", "Spain"),
        ("LF", "France"),
    ]
    aircraft = [
        ("B738", None, 189),
        ("AN12", None, 20),
        ("B190", None, 19),
        ("NULL", None, None),
    ]
    return ScopeFilter(
        make_df(spark, lookups.REGIONS.schema, regions),
        make_df(spark, lookups.AIRCRAFT.schema, aircraft),
        study,
    )


def tracked_row(firstseen: str | None = "2019-06-01 10:00:00", **changes) -> dict:
    return {
        "icao24": "aaaaaa",
        "registration": "QQ-AAA",
        "typecode": "B738",
        "origin": "EHAM",
        "destination": "EGLL",
        "firstseen": firstseen,
        "source_path": "raw/undated.csv",
    } | changes


def filed_row(flight_id: int = 1, **changes) -> dict:
    return {
        "flight_id": flight_id,
        "adep": "EHAM",
        "ades": "EGLL",
        "ac_type": "B738",
        "ac_registration": "QQ-AAA",
        "filed_off_block_time": "01-06-2019 10:00:00",
        "filed_arrival_time": "01-06-2019 11:00:00",
        "actual_off_block_time": "01-06-2019 10:00:00",
        "actual_arrival_time": "01-06-2019 11:00:00",
        "source_path": "raw/Flights_2019_06.csv",
    } | changes


def raw_tracked(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, feeds.TRACKED.schema, rows)


def raw_filed(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, feeds.FILED.schema, rows)


def write_files(root: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return str(root)


def csv_lines(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8-sig") as file:
        return [fields for fields in csv.reader(file) if fields]
