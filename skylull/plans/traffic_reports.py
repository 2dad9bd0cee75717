"""Write the traffic reports as CSV folders, and build chart series from stored mean durations."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from skylull.analyses.route_traffic import RouteTraffic, build_duration_series
from skylull.functions.codes import ROUTE
from skylull.plans.cleaning import load_clean_tracked
from skylull.session import run_concurrently
from skylull.sources.result_sets import read_result_sets
from skylull.sources.storage import Storage
from skylull.sources.tables import write_csv, write_csv_folders
from skylull.study import DEFAULT_STUDY, Study

MEAN_DURATION_SCHEMA = (
    "origin string, destination string, year int, month int, avg_time_difference double"
)
# The column names Spark generates when these grouping expressions have no alias.
UNALIASED_HEADERS = {"year(firstseen)": "year", "month(firstseen)": "month"}


@dataclass(frozen=True)
class TrafficReport:
    """A report's computation and output layout.

    The report is written to ``folder`` or, if ``split_by`` is set, partitioned into one folder
    ``<folder>_<value>...`` for each combination of values in ``parts``.
    """

    folder: str
    compute: Callable[[RouteTraffic], DataFrame]
    split_by: Sequence[str] = ()
    parts: Sequence[Sequence[str]] = ((),)

    @property
    def folders(self) -> list[str]:
        return list(
            dict.fromkeys("_".join([self.folder, *values]) for values in self.parts)
        )

    def store(
        self,
        traffic: RouteTraffic,
        output: str,
        *,
        append: bool = False,
        skip: Collection[str] = (),
    ) -> DataFrame:
        """Write the report under ``output`` and return the stored rows.

        For a partitioned report, folders listed in ``skip`` are not written.
        """
        df = self.compute(traffic)
        if not self.split_by:
            return write_csv(df, f"{output}/{self.folder}", append=append)
        df = df.withColumn("folder", concat_ws("_", lit(self.folder), *self.split_by))
        folders = [name for name in self.folders if name not in skip]
        return write_csv_folders(df, output, folders, append=append)


def traffic_reports(study: Study = DEFAULT_STUDY) -> dict[str, TrafficReport]:
    """Return the study's seven report definitions, keyed by name."""
    return {
        "route_flight_counts": TrafficReport("flight_count", RouteTraffic.route_counts),
        "origin_monthly_counts": TrafficReport(
            "flight_count",
            partial(RouteTraffic.monthly_counts, origins=study.report_origins),
            split_by=["origin"],
            parts=[[origin] for origin in study.report_origins],
        ),
        "hub_monthly_avg_duration": TrafficReport(
            "avg_timedif",
            partial(RouteTraffic.monthly_mean_durations, routes=study.hub_routes),
            split_by=ROUTE,
            parts=study.hub_routes,
        ),
        "monthly_duration_extremes": TrafficReport(
            "min_max_duration", RouteTraffic.monthly_duration_extremes
        ),
        "daily_count_extremes": TrafficReport(
            "min_max_numflights", RouteTraffic.daily_count_extremes
        ),
        "lockdown_traffic_by_month": TrafficReport(
            "avg_flights_per_month", RouteTraffic.lockdown_flights_by_month
        ),
        "lockdown_duration_comparison": TrafficReport(
            "avg_duration", RouteTraffic.lockdown_durations
        ),
    }


def store_traffic_reports(
    spark: SparkSession,
    clean_path: str,
    output: str,
    study: Study = DEFAULT_STUDY,
    *,
    names: Sequence[str] | None = None,
    append: bool = False,
) -> dict[str, DataFrame]:
    """Write the named reports (all by default) from a single scan of the stored cleaned table.

    Fails if an output folder exists, unless ``append`` is set. Appending does not deduplicate.
    Returns each report's stored rows.
    """
    available = traffic_reports(study)
    reports = {name: available[name] for name in names or available}
    if not append:
        folders = [folder for report in reports.values() for folder in report.folders]
        Storage(spark).refuse_existing(*(f"{output}/{folder}" for folder in folders))
    traffic = RouteTraffic.of(load_clean_tracked(spark, clean_path), study).summarised()
    writes = [
        partial(report.store, traffic, output, append=append)
        for report in reports.values()
    ]
    return dict(zip(reports, run_concurrently(spark, writes)))


def load_duration_series(
    spark: SparkSession, results_path: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build chart series from the result sets whose name starts with 'avg' and contains the hub."""
    mean_durations = read_result_sets(
        spark,
        results_path,
        lambda name: name.startswith("avg") and study.hub in name,
        MEAN_DURATION_SCHEMA,
        UNALIASED_HEADERS,
    )
    return build_duration_series(mean_durations)
