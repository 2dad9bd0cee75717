"""Traffic reports: flight counts and durations per route, by month and by lockdown status."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    make_date,
    min_by,
    row_number,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from skylull.functions.codes import ROUTE
from skylull.functions.times import year_and_month
from skylull.operators.cleaning import in_lockdown
from skylull.operators.reshaping import stack
from skylull.sources.scratch import materialize
from skylull.study import DEFAULT_STUDY, Study

REPORT_KEYS = (*ROUTE, "year", "month")

_ADDITIVE_COLUMNS = (
    "flights",
    "timed_flights",
    "total_duration",
    "capped_flights",
    "capped_duration",
)


@dataclass(frozen=True)
class RouteTraffic:
    """Partial aggregates of cleaned tracked flights, used to build every traffic report.

    Rows may be at flight or route-day grain; both produce the same reports.
    """

    tallies: DataFrame

    @classmethod
    def of(
        cls, clean_flights: DataFrame, study: Study = DEFAULT_STUDY
    ) -> "RouteTraffic":
        duration = col("time_difference")
        duration_under_cap = when(duration < study.duration_cap, duration)
        return cls(
            clean_flights.select(
                *ROUTE,
                to_date("firstseen").alias("day"),
                in_lockdown().alias("in_lockdown"),
                lit(1).alias("flights"),
                duration.isNotNull().cast("int").alias("timed_flights"),
                duration.alias("total_duration"),
                duration_under_cap.isNotNull().cast("int").alias("capped_flights"),
                duration_under_cap.alias("capped_duration"),
                duration.alias("min_duration"),
                duration.alias("max_duration"),
            )
        )

    def summarised(self) -> "RouteTraffic":
        """Materialize route-day aggregates so that all reports share one scan of the flights."""
        daily_totals = self.tallies.groupBy(*ROUTE, "day", "in_lockdown").agg(
            *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
            *_duration_min_max(),
        )
        return RouteTraffic(materialize(daily_totals))

    def route_counts(self) -> DataFrame:
        """Count flights per route."""
        return self.tallies.groupBy(*ROUTE).agg(F.sum("flights").alias("count"))

    def monthly_counts(self, origins: Sequence[str]) -> DataFrame:
        """Count flights per route and month from ``origins``. Undated flights get a null month."""
        return (
            self.tallies.where(col("origin").isin(*origins))
            .groupBy(*ROUTE, *year_and_month("day"))
            .agg(F.sum("flights").alias("count"))
        )

    def monthly_mean_durations(self, routes: Sequence[tuple[str, str]]) -> DataFrame:
        """Return the monthly mean duration on ``routes``, for flights under the duration cap."""
        route_literals = [
            array(lit(origin), lit(destination)) for origin, destination in routes
        ]
        return (
            self.tallies.where(col("origin").isin({origin for origin, _ in routes}))
            .where(col("destination").isin({destination for _, destination in routes}))
            .where(array(*ROUTE).isin(route_literals))
            .groupBy(*ROUTE, *year_and_month("day"))
            .agg(
                _mean("capped_duration", "capped_flights").alias("avg_time_difference")
            )
            .where(col("avg_time_difference").isNotNull())
        )

    def monthly_duration_extremes(self) -> DataFrame:
        """Return the min and max duration per route and month, ignoring the duration cap."""
        return self.tallies.groupBy(*ROUTE, *year_and_month("day")).agg(
            *_duration_min_max()
        )

    def daily_count_extremes(self) -> DataFrame:
        """Return the min and max daily count per route and month, over days with flights."""
        daily_counts = self._flights_by(col("day"))
        return daily_counts.groupBy(*ROUTE, *year_and_month("day")).agg(
            *_flight_count_min_max()
        )

    def monthly_count_extremes(self) -> DataFrame:
        """Return each route's quietest and busiest month with flights; ties go to the earliest."""
        month_start = col("month_start")
        flights = col("flights")
        return (
            self._flights_by_month()
            .groupBy(*ROUTE)
            .agg(
                *_flight_count_min_max(),
                min_by(month_start, struct(flights, month_start)).alias(
                    "quietest_month"
                ),
                min_by(month_start, struct(-flights, month_start)).alias(
                    "busiest_month"
                ),
            )
        )

    def lockdown_flights_by_month(self) -> DataFrame:
        """Count flights in and out of lockdown per route, for months that contain both.

        The counts are not normalized by the number of days in each group.
        """
        return self._compare_monthly_flights(*ROUTE, *year_and_month("month_start"))

    def lockdown_flights_by_route(self) -> DataFrame:
        """Return each route's mean monthly flight count in and out of lockdown.

        Each mean excludes months with no flights in that group. Partial months are not scaled.
        """
        return self._compare_monthly_flights(*ROUTE)

    def lockdown_durations(self) -> DataFrame:
        """Return each route's mean duration in and out of lockdown, ignoring the duration cap."""
        return compare_by_lockdown_status(
            self.tallies,
            ROUTE,
            "avg_duration",
            col("total_duration"),
            col("timed_flights"),
        )

    def _flights_by(self, *keys: Column | str) -> DataFrame:
        return self.tallies.groupBy(*ROUTE, *keys).agg(
            F.sum("flights").alias("flights")
        )

    def _flights_by_month(self, *keys: str) -> DataFrame:
        dated_flight_count = F.sum(when(col("day").isNotNull(), col("flights")))
        return (
            self.tallies.groupBy(
                *ROUTE, trunc("day", "month").alias("month_start"), *keys
            )
            .agg(dated_flight_count.alias("flights"))
            .where(col("flights").isNotNull())
        )

    def _compare_monthly_flights(self, *keys: Column | str) -> DataFrame:
        monthly_counts = self._flights_by_month("in_lockdown")
        return compare_by_lockdown_status(
            monthly_counts, keys, "avg_flights_per_month", col("flights"), lit(1)
        )


def compare_by_lockdown_status(
    df: DataFrame,
    keys: Sequence[Column | str],
    metric: str,
    total: Column,
    weight: Column,
) -> DataFrame:
    """Compute ``sum(total) / sum(weight)`` as ``<metric>_lockdown`` and ``<metric>_non_lockdown``.

    A single conditional aggregation replaces an inner join of the two groups' aggregates: a key is
    kept if both groups have rows, even if one group's mean is null.
    """
    is_lockdown = col("in_lockdown")
    means = [
        _mean(when(condition, total), when(condition, weight)).alias(
            f"{metric}_{suffix}"
        )
        for condition, suffix in (
            (is_lockdown, "lockdown"),
            (~is_lockdown, "non_lockdown"),
        )
    ]
    return (
        df.groupBy(*keys)
        .agg(*means, (F.max(is_lockdown) & ~F.min(is_lockdown)).alias("on_both_sides"))
        .where("on_both_sides")
        .drop("on_both_sides")
    )


def build_duration_series(monthly_means: DataFrame) -> DataFrame:
    """Build a date-ordered series of mean minutes per result set and route. Gaps are not filled."""
    points = monthly_means.select(
        "result_set",
        *ROUTE,
        make_date("year", "month", lit(1)).alias("date"),
        (col("avg_time_difference") / 60).alias("avg_minutes"),
    )
    by_date = Window.partitionBy("result_set", *ROUTE).orderBy("date")
    return points.withColumn(
        "position", row_number().over(by_date)
    ).sortWithinPartitions("result_set", *ROUTE, "date")


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union the reports into a long table with one row per report row and measure."""
    tables = []
    for name, report in reports.items():
        keys = [column for column in report.columns if column in REPORT_KEYS]
        measures = [
            col(c).cast("double").alias(c) for c in report.columns if c not in keys
        ]
        unpivoted = report.unpivot(keys, measures, "measure", "value")
        tables.append(unpivoted.withColumn("report", lit(name)))
    return stack(tables).select("report", *REPORT_KEYS, "measure", "value")


def _mean(total: Column | str, count: Column | str) -> Column:
    return try_divide(F.sum(total), F.sum(count))


def _duration_min_max() -> list[Column]:
    return [
        F.min("min_duration").alias("min_duration"),
        F.max("max_duration").alias("max_duration"),
    ]


def _flight_count_min_max() -> list[Column]:
    return [
        F.min("flights").alias("min_numflights"),
        F.max("flights").alias("max_numflights"),
    ]
