"""Read delivered CSV files by column name or position, validate their records, and audit them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    size,
    transform,
    when,
)

from skylull.functions.codes import TRACKED_FILE_TAG, extract_file_tag
from skylull.functions.csv_text import get_field
from skylull.functions.paths import is_csv_file
from skylull.operators.parsing import parse_tracked
from skylull.operators.reshaping import stack
from skylull.sources.csv_files import CsvFiles
from skylull.sources.feeds import TRACKED


def union_by_position(files: CsvFiles, column_names: Sequence[str]) -> DataFrame:
    """Union the files' records, assigning column names by position and ignoring the headers.

    Values remain strings. Missing fields are null and extra fields are dropped.
    """
    return files.records().select(
        *(
            get_field(col("fields"), lit(pos)).alias(name)
            for pos, name in enumerate(column_names, 1)
        )
    )


def union_by_name(
    files: CsvFiles, column_names: Sequence[str], dataset: Column
) -> DataFrame:
    """Union the files' records by column name, adding a ``dataset`` derived from ``file_path``.

    Values remain strings. Columns missing from a file are null.
    """
    records = files.records(
        lambda headers: _locate(headers, col("header"), column_names)
    )
    return records.select(dataset.alias("dataset"), *_extract_fields(column_names))


def parse_valid_flights(files: CsvFiles) -> DataFrame:
    """Parse tracked flights, excluding the records reported by ``find_rejected_records``."""

    def locate_required_columns(headers: DataFrame) -> DataFrame:
        return _locate(
            headers.where(_has_required_columns()), _folded_header(), TRACKED.required
        )

    valid_records = files.records(locate_required_columns).where(~_is_malformed())
    raw_df = valid_records.select(
        "file_path",
        extract_file_tag("file_path", TRACKED_FILE_TAG).alias("filename"),
        *_extract_fields(TRACKED.required),
    )
    return parse_tracked(raw_df).select(*raw_df.columns)


def find_rejected_records(files: CsvFiles) -> DataFrame:
    """Return ``file_path, reason, line`` for rejected CSV files and malformed lines.

    A file that is empty or lacks required columns is rejected entirely, with a null ``line``.
    """
    reason = when(col("header").isNull(), "empty").when(
        ~_has_required_columns(), "missing_columns"
    )
    rejected_files = (
        files.inventory()
        .where(is_csv_file("file_path"))
        .select("file_path", reason.alias("reason"))
        .dropna()
    )
    rejected_lines = (
        files.records(lambda headers: headers.where(_has_required_columns()))
        .where(_is_malformed())
        .select("file_path", lit("wrong_field_count").alias("reason"), "line")
    )
    return stack([rejected_files, rejected_lines])


def audit(files: CsvFiles) -> DataFrame:
    """Report each file's load status and its counts of header fields, data and malformed lines."""
    file_metadata = files.inventory().select(
        "file_path",
        "size_bytes",
        array_size("header").alias("header_fields"),
        _has_required_columns().alias("loadable"),
    )
    lines = files.records().select("file_path", _is_malformed().alias("malformed"))
    file_stats = (
        stack([file_metadata, lines])
        .groupBy("file_path")
        .agg(
            F.max("size_bytes").alias("size_bytes"),
            F.max("loadable").alias("loadable"),
            coalesce(F.max("header_fields"), lit(0)).alias("header_fields"),
            count("malformed").alias("data_lines"),
            count_if("malformed").alias("malformed_lines"),
        )
    )
    is_csv = is_csv_file("file_path")
    status = (
        when(~is_csv, "ignored")
        .when(col("header_fields") == 0, "empty")
        .when(~col("loadable"), "missing_columns")
        .when(col("data_lines") == 0, "no_rows")
        .otherwise("ok")
    )
    counts = [
        when(is_csv, col(name)).alias(name)
        for name in ("header_fields", "data_lines", "malformed_lines")
    ]
    return file_stats.select("file_path", "size_bytes", status.alias("status"), *counts)


def _locate(
    headers: DataFrame, header: Column, column_names: Sequence[str]
) -> DataFrame:
    return headers.withColumn(
        "positions", array(*(array_position(header, n) for n in column_names))
    )


def _extract_fields(column_names: Sequence[str]) -> list[Column]:
    fields = col("fields")
    positions = col("positions")
    return [
        get_field(fields, positions[index]).alias(name)
        for index, name in enumerate(column_names)
    ]


def _folded_header() -> Column:
    return transform("header", lambda name: lower(name))


def _has_required_columns() -> Column:
    return size(array_except(lit(list(TRACKED.required)), _folded_header())) == 0


def _is_malformed() -> Column:
    return size("fields") != size("header")
