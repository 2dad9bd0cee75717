"""Queries that audit, load and compact CSV landing files."""

from pyspark.sql import DataFrame, SparkSession

from skylull.operators import delivered_files
from skylull.plans.compaction import (
    compact_folders,
    merged_dataset_name,
    load_merged_files,
)
from skylull.plans.intake import load_tracked_files
from skylull.sources.feeds import TRACKED
from skylull.sources.inputs import Inputs
from skylull.sources.scratch import scratch_path

EXTRACT_COLUMNS = ("callsign", *TRACKED.required, "remark")


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landing file can be loaded and count its malformed lines."""
    return delivered_files.audit(Inputs.in_folder(spark, data_dir).landing_files())


def read_tracked_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flights from landing files by column name, quarantining rejected records."""
    files = Inputs.in_folder(spark, data_dir).landing_files()
    return load_tracked_files(files, scratch_path(spark, "intake")).accepted


def stack_csv_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the five-column landing files, assigning column names by position."""
    files = Inputs.in_folder(spark, data_dir).landing_files()
    columns = TRACKED.required
    return delivered_files.union_by_position(
        files.with_header_size(len(columns)), columns
    )


def compact_csv_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each folder of landing files into one CSV and read the rows back."""
    output_path = scratch_path(spark, "merged")
    compact_folders(Inputs.in_folder(spark, data_dir).landing_files(), output_path)
    merged_files = load_merged_files(spark, output_path)
    return delivered_files.union_by_name(
        merged_files, EXTRACT_COLUMNS, merged_dataset_name()
    )
