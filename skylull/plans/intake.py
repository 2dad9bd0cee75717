"""Ingestion jobs that load, validate and deduplicate deliveries and track their corrections."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, struct

from skylull.analyses.quality import with_validation_errors
from skylull.functions.codes import ROUTE
from skylull.functions.times import seconds_between
from skylull.operators.delivered_files import parse_valid_flights, find_rejected_records
from skylull.operators.parsing import (
    FILED_COLUMN_RENAMES,
    FILED_TIME_COLUMNS,
    parse_filed,
    parse_tracked,
)
from skylull.operators.reshaping import explode_variants, stack
from skylull.operators.selection import filter_without_pushdown
from skylull.operators.versions import deduplicate_across_files, build_version_history
from skylull.session import run_concurrently
from skylull.sources.csv_files import CsvFiles
from skylull.sources.inputs import Inputs
from skylull.sources.scratch import materialize_lookup, materialize
from skylull.sources.tables import write_parquet

CORRECTABLE_COLUMNS = ("adep", "ades", "ac_type", *FILED_TIME_COLUMNS)


class ValidationResult(NamedTuple):
    """The stored rows that passed validation and those that were rejected."""

    accepted: DataFrame
    rejected: DataFrame


def load_tracked_files(files: CsvFiles, output: str) -> ValidationResult:
    """Write the files' valid flights to ``flights`` and their invalid records to ``rejected``."""
    return _store_validation_result(
        {
            f"{output}/flights": parse_valid_flights(files),
            f"{output}/rejected": find_rejected_records(files),
        }
    )


def store_typed_feeds(inputs: Inputs, output: str) -> tuple[DataFrame, DataFrame]:
    """Write every row of both feeds, with parsed timestamps, to ``tracked`` and ``filed``."""
    tracked, filed = run_concurrently(
        inputs.spark, [inputs.raw_tracked, inputs.raw_filed]
    )
    tables = {
        f"{output}/tracked": parse_tracked(tracked),
        f"{output}/filed": parse_filed(filed),
    }
    return tuple(_store_validation_result(tables))


def compute_control_totals(
    tracked: DataFrame,
    filed: DataFrame,
    delivery_keys: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute control totals per feed and delivery, to reconcile against the sender's totals.

    Each file is one delivery, unless ``delivery_keys`` derives other grouping keys from
    ``source_path``. The keys are evaluated once per file, and each feed is scanned once.
    """
    keys = delivery_keys or {"source_path": col("source_path")}
    feeds = {
        "tracked": (tracked, "firstseen", "lastseen"),
        "filed": (filed, "actual_departure", "actual_arrival"),
    }
    flights = stack(
        df.select(
            lit(name).alias("feed"),
            "source_path",
            *ROUTE,
            "typecode",
            col(departure_col).alias("departure"),
            seconds_between(departure_col, arrival_col).alias("seconds"),
        )
        for name, (df, departure_col, arrival_col) in feeds.items()
    )
    partial_totals = materialize(_aggregate_per_file(flights))
    file_key = struct("feed", "source_path").alias("file")
    delivery_struct = struct(*(key.alias(name) for name, key in keys.items())).alias(
        "delivery"
    )
    delivery_lookup = materialize_lookup(
        partial_totals.select("feed", "source_path")
        .distinct()
        .select(file_key, delivery_struct)
    )
    # With one row per route and one per type in each delivery, plain counts are distinct counts.
    return (
        partial_totals.select("*", file_key)
        .join(delivery_lookup, "file")
        .groupBy("feed", "delivery", *ROUTE, "typecode")
        .agg(*_control_total_aggregates())
        .groupBy("feed", *(col("delivery")[name].alias(name) for name in keys))
        .agg(
            count_if(isnotnull("origin") & isnotnull("destination")).alias("routes"),
            count("typecode").alias("typecodes"),
            *_control_total_aggregates(),
        )
        .select(
            "feed",
            *keys,
            "row_count",
            "routes",
            "typecodes",
            "earliest",
            "latest",
            "total_seconds",
        )
    )


def quarantine_filed(raw_filed: DataFrame, output: str) -> ValidationResult:
    """Write parsed valid rows to ``sound``, and raw invalid rows with reasons to ``faulty``."""
    validated = with_validation_errors(raw_filed)
    is_valid = col("reasons") == ""
    valid_rows = filter_without_pushdown(
        validated.drop(*FILED_TIME_COLUMNS), is_valid
    ).drop("reasons")
    return _store_validation_result(
        {
            f"{output}/sound": valid_rows.withColumnsRenamed(FILED_COLUMN_RENAMES),
            f"{output}/faulty": filter_without_pushdown(
                validated.drop(*FILED_TIME_COLUMNS.values()), ~is_valid
            ),
        }
    )


def store_distinct_tracked(raw_tracked: DataFrame, output: str) -> DataFrame:
    """Deduplicate tracked rows across files and write the result."""
    return write_parquet(deduplicate_across_files(raw_tracked), output)


def store_correction_history(raw_filed: DataFrame, output: str) -> DataFrame:
    """Write every version of each filed flight, with its successor and the columns it changed."""
    return write_parquet(build_version_history(raw_filed, CORRECTABLE_COLUMNS), output)


def _aggregate_per_file(flights: DataFrame) -> DataFrame:
    """Aggregate each file to one row per route and one row of totals per aircraft type.

    The two are grouped separately because their combined cardinality is close to the flight count.
    """
    by_route = {name: col(name) for name in ROUTE}
    by_type = {
        "typecode": col("typecode"),
        "row_count": lit(1),
        "earliest": col("departure"),
        "latest": col("departure"),
        "total_seconds": col("seconds"),
    }
    nulls = dict.fromkeys(by_route | by_type, lit(None))
    return (
        flights.select(
            "feed", "source_path", explode_variants(nulls | by_route, nulls | by_type)
        )
        .groupBy("feed", "source_path", *ROUTE, "typecode")
        .agg(*_control_total_aggregates())
    )


def _control_total_aggregates() -> list[Column]:
    agg_funcs = {
        "row_count": F.sum,
        "earliest": F.min,
        "latest": F.max,
        "total_seconds": F.sum,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _store_validation_result(tables: dict[str, DataFrame]) -> ValidationResult:
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(write_parquet, df, path) for path, df in tables.items()]
    return ValidationResult(*run_concurrently(spark, writes))
