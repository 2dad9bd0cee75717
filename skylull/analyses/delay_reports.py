"""Delay reports: yearly means over cleaned filed flights, inside and outside the COVID window.

All means are in signed seconds. Each ignores nulls independently, so the mean total delay may
differ from the sum of the mean departure and arrival delays.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    grouping_id,
    lit,
    when,
    year,
)

from skylull.functions.codes import ROUTE
from skylull.operators.calendar import Calendar
from skylull.operators.cleaning import label_lockdowns

DELAY_MEANS = ("avg_delay_departure", "avg_delay_destination", "avg_total_delay")
DURATION_MEANS = ("avg_filed_duration", "avg_actual_duration")


@dataclass(frozen=True)
class DelayReport:
    name: str
    keys: tuple[str, ...]
    means: tuple[str, ...]


BY_ORIGIN = DelayReport("departure", ("origin",), DELAY_MEANS)
BY_DESTINATION = DelayReport("destination", ("destination",), DELAY_MEANS)
BY_ROUTE = DelayReport("routes", ROUTE, DELAY_MEANS + DURATION_MEANS)
BY_AIRCRAFT = DelayReport("aircraft", ("typecode",), DELAY_MEANS + DURATION_MEANS)
ALL_REPORTS = (BY_ORIGIN, BY_DESTINATION, BY_ROUTE, BY_AIRCRAFT)


def compute_yearly_delays(
    clean_flights: DataFrame, report: DelayReport, during_covid: bool | None = None
) -> DataFrame:
    """Compute one report, optionally filtered on the COVID flag. Undated flights get a null year."""
    flights = _with_year(clean_flights, during_covid)
    return flights.groupBy(*report.keys, "is_during_covid", "year").agg(
        *_build_mean_aggregations(report.means)
    )


def compute_all_yearly_delays(
    clean_flights: DataFrame, during_covid: bool | None = None
) -> DataFrame:
    """Compute all four reports in a single scan, identified by the ``report`` column.

    Columns that do not apply to a report are null.
    """
    dimension_cols = (*ROUTE, "typecode")
    common_keys = ("is_during_covid", "year")
    grouping_sets = [[*common_keys, *report.keys] for report in ALL_REPORTS]
    name_by_grouping_id = create_map(
        *(
            lit(value)
            for report in ALL_REPORTS
            for value in (_grouping_id(dimension_cols, report.keys), report.name)
        )
    )
    reports = (
        _with_year(clean_flights, during_covid)
        .groupingSets(grouping_sets, *common_keys, *dimension_cols)
        .agg(
            name_by_grouping_id[grouping_id().cast("int")].alias("report"),
            *_build_mean_aggregations(DELAY_MEANS + DURATION_MEANS),
        )
    )
    duration_cols = [
        when(col("report").isin(_get_reports_with_metric(metric)), col(metric)).alias(
            metric
        )
        for metric in DURATION_MEANS
    ]
    return reports.select(
        "report", *common_keys, *dimension_cols, *DELAY_MEANS, *duration_cols
    )


def compute_elapsed_durations(clean_flights: DataFrame) -> DataFrame:
    """Compute the true mean elapsed time per route and year for flights with all four timestamps.

    The reports' ``avg_actual_duration`` is included for comparison. That metric adds the departure
    delay instead of subtracting it, so it exceeds the elapsed time by twice that delay.
    """
    has_all_times = _actual_duration().isNotNull()
    return (
        _with_year(clean_flights, None)
        .withColumn(
            "filed_time_difference", when(has_all_times, col("filed_time_difference"))
        )
        .groupBy(*ROUTE, "is_during_covid", "year")
        .agg(
            count("filed_time_difference").alias("flights"),
            *_build_mean_aggregations(
                ("avg_filed_duration", "avg_elapsed_duration", "avg_actual_duration")
            ),
        )
        .where(col("flights") > 0)
    )


def compute_lockdown_delays(clean_flights: DataFrame, lockdowns: Calendar) -> DataFrame:
    """Compute mean delays per origin and lockdown. Non-lockdown flights are grouped under ''."""
    return (
        label_lockdowns(clean_flights, lockdowns, "actual_departure")
        .groupBy("origin", "lockdown_name")
        .agg(count("*").alias("flights"), *_build_mean_aggregations(DELAY_MEANS))
    )


def _with_year(clean_flights: DataFrame, during_covid: bool | None) -> DataFrame:
    if during_covid is not None:
        clean_flights = clean_flights.where(col("is_during_covid") == during_covid)
    return clean_flights.withColumn("year", year("actual_departure"))


def _actual_duration() -> Column:
    return col("filed_time_difference") + col("delay_departure") + col("delay_arrival")


def _build_mean_aggregations(metric_names: Sequence[str]) -> list[Column]:
    filed_duration = col("filed_time_difference")
    departure_delay = col("delay_departure")
    arrival_delay = col("delay_arrival")
    metric_exprs = {
        "avg_delay_departure": departure_delay,
        "avg_delay_destination": arrival_delay,
        "avg_total_delay": departure_delay + arrival_delay,
        "avg_filed_duration": filed_duration,
        "avg_actual_duration": _actual_duration(),
        "avg_elapsed_duration": filed_duration - departure_delay + arrival_delay,
    }
    return [avg(metric_exprs[name]).alias(name) for name in metric_names]


def _get_reports_with_metric(metric: str) -> list[str]:
    return [report.name for report in ALL_REPORTS if metric in report.means]


def _grouping_id(columns: Sequence[str], grouping_set: Sequence[str]) -> int:
    """Return Spark's grouping ID: a bitmask of excluded columns, last column in the lowest bit."""
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(columns))
        if name not in grouping_set
    )
