"""Write the delay reports: one CSV file per report and COVID flag value."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from skylull.analyses.delay_reports import (
    ALL_REPORTS,
    DelayReport,
    compute_all_yearly_delays,
    compute_yearly_delays,
)
from skylull.functions.paths import folder_name
from skylull.plans.cleaning import load_clean_filed
from skylull.session import run_concurrently
from skylull.sources.scratch import materialize
from skylull.sources.storage import Storage
from skylull.sources.tables import write_csv_folders


def report_folder(report: DelayReport, during_covid: bool) -> str:
    return report.name + ("covid" if during_covid else "nocovid")


def report_folders(
    *reports: DelayReport, during_covid: bool | None = None
) -> list[str]:
    """Return the folder names of the given reports for one or both COVID flag values."""
    covid_flags = (True, False) if during_covid is None else (during_covid,)
    return [report_folder(report, flag) for report in reports for flag in covid_flags]


def store_delay_report(
    clean_df: DataFrame,
    output: str,
    report: DelayReport,
    during_covid: bool | None = None,
) -> DataFrame:
    """Write one report for one or both COVID flag values and return the stored rows."""
    report_df = compute_yearly_delays(clean_df, report, during_covid)
    stored_df = _write_by_covid_flag(
        report_df, output, report, report_folders(report, during_covid=during_covid)
    )
    is_during_covid = folder_name("_metadata.file_path") == report_folder(report, True)
    return stored_df.withColumn("is_during_covid", is_during_covid).select(
        *report_df.columns
    )


def store_delay_reports(
    spark: SparkSession,
    clean_path: str,
    output: str,
    *,
    during_covid: bool | None = None,
    skip: Collection[str] = (),
) -> DataFrame:
    """Write all reports from a single scan of the cleaned table and return them as one DataFrame.

    Fails before doing any work if an output folder already exists and is not listed in ``skip``.
    """
    pending_folders = {
        report: [
            f
            for f in report_folders(report, during_covid=during_covid)
            if f not in skip
        ]
        for report in ALL_REPORTS
    }
    Storage(spark).refuse_existing(
        *(f"{output}/{f}" for names in pending_folders.values() for f in names)
    )
    reports_df = materialize(
        compute_all_yearly_delays(load_clean_filed(spark, clean_path), during_covid)
    )
    write_jobs = [
        partial(
            _write_by_covid_flag,
            reports_df.where(col("report") == report.name),
            output,
            report,
            folders,
        )
        for report, folders in pending_folders.items()
        if folders
    ]
    run_concurrently(spark, write_jobs)
    return reports_df


def _write_by_covid_flag(
    rows: DataFrame, output: str, report: DelayReport, folders: list[str]
) -> DataFrame:
    covid_folder, non_covid_folder = report_folders(report)
    folder = when(col("is_during_covid"), covid_folder).otherwise(non_covid_folder)
    output_df = rows.select(*report.keys, "year", *report.means, folder.alias("folder"))
    return write_csv_folders(output_df, output, folders, single_file=True)
