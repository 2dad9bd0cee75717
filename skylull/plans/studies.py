"""End-to-end pipelines for the traffic and delay studies, each writing to a single folder.

Outputs are written atomically and existing outputs are skipped, so an interrupted run can be
resumed by running it again.
"""

import json
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skylull.analyses.delay_reports import ALL_REPORTS
from skylull.analyses.route_traffic import RouteTraffic
from skylull.plans import cleaning
from skylull.plans.compaction import merge_result_sets
from skylull.plans.delay_reports import report_folders, store_delay_reports
from skylull.plans.traffic_reports import load_duration_series, traffic_reports
from skylull.session import run_concurrently
from skylull.sources.inputs import Inputs
from skylull.sources.result_sets import (
    count_rows,
    count_stored_rows,
    count_rows_per_file,
)
from skylull.sources.storage import Storage
from skylull.sources.tables import read_csv, write_csv
from skylull.study import DEFAULT_STUDY, Study

PARAMETERS_FILE = "_study.json"


def run_traffic_study(
    inputs: Inputs, output: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Clean the tracked feed, write and merge the reports, and build the chart series.

    Writes ``clean``, ``reports/<name>``, ``merged/<name>.csv`` and ``series`` under ``output``, and
    returns the row count of each stored result set.
    """
    spark = inputs.spark
    storage = Storage(spark)
    clean_path, reports_path, merged_path, series_path = (
        f"{output}/{stage}" for stage in ("clean", "reports", "merged", "series")
    )
    names = [
        name for report in traffic_reports(study).values() for name in report.folders
    ]
    _register_run(output, study, inputs, "tracked", "regions", "aircraft", "lockdowns")

    if not storage.exists(clean_path):
        cleaning.store_clean_tracked(inputs, clean_path, study, "parquet")
    clean_flights = cleaning.load_clean_tracked(spark, clean_path)
    _store_missing_traffic_reports(spark, clean_flights, reports_path, study)
    if not storage.exists(merged_path):
        merge_result_sets(spark, reports_path, names, merged_path)
    series = load_duration_series(spark, merged_path, study)
    if not storage.exists(series_path):
        write_csv(series, series_path)

    return count_rows(
        ["clean", *names, "series"],
        count_stored_rows("clean", clean_flights),
        count_rows_per_file(spark, merged_path, names),
        count_stored_rows("series", read_csv(spark, [series_path], series.schema)),
    )


def run_delay_study(
    inputs: Inputs,
    output: str,
    study: Study = DEFAULT_STUDY,
    *,
    clean: bool = True,
    report: bool = True,
) -> DataFrame:
    """Clean the filed feed, write the eight delay reports, or both.

    Reports are built from the stored table, so the raw feed is not needed with ``clean=False``.
    Writes ``clean`` and ``reports/<name>`` under ``output``, and returns the row count of each.
    """
    spark = inputs.spark
    storage = Storage(spark)
    clean_path = f"{output}/clean"
    reports_path = f"{output}/reports"
    names = report_folders(*ALL_REPORTS)

    if clean:
        _register_run(output, study, inputs, "filed", "regions", "aircraft")
        if not storage.exists(clean_path):
            cleaning.store_clean_filed(inputs, clean_path, study, "parquet")
    clean_flights = cleaning.load_clean_filed(spark, clean_path)
    completed = set(storage.names_in(reports_path))
    if report and not completed.issuperset(names):
        store_delay_reports(spark, clean_path, reports_path, skip=completed)

    return count_rows(
        ["clean", *names],
        count_stored_rows("clean", clean_flights),
        count_rows_per_file(spark, reports_path, names),
    )


def _store_missing_traffic_reports(
    spark: SparkSession, clean_flights: DataFrame, output: str, study: Study
) -> None:
    completed = set(Storage(spark).names_in(output))
    missing = [
        r
        for r in traffic_reports(study).values()
        if not completed.issuperset(r.folders)
    ]
    if missing:
        traffic = RouteTraffic.of(clean_flights, study).summarised()
        writes = [
            partial(report.store, traffic, output, skip=completed) for report in missing
        ]
        run_concurrently(spark, writes)


def _register_run(output: str, study: Study, inputs: Inputs, *input_names: str) -> None:
    """Record the run's parameters and input paths, and raise if a resumed run does not match."""
    storage = Storage(inputs.spark)
    path = f"{output}/{PARAMETERS_FILE}"
    input_paths = {
        name: storage.qualified(inputs.path_of(name)) for name in input_names
    }
    config_json = json.dumps(
        {"study parameters": asdict(study), "inputs": input_paths},
        default=str,
        indent=2,
    )
    if not storage.exists(path):
        with storage.staging_in(output) as staging:
            storage.write_text(f"{staging}/{PARAMETERS_FILE}", config_json)
            storage.move(f"{staging}/{PARAMETERS_FILE}", path)
    saved_config = json.loads(storage.read_text(path))
    for section, values in json.loads(config_json).items():
        if saved_config.get(section) != values:
            raise ValueError(f"{output} holds a run with other {section}; see {path}")
