"""Deduplication and version tracking for flights that are redelivered or corrected."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    expr,
    isnull,
    lag,
    lead,
    struct,
    when,
    xxhash64,
)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark applies the one-row-per-key limit both before and after the shuffle, so even a hot key
    shuffles only one row from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def get_latest_versions(filed: DataFrame) -> DataFrame:
    """Return each filed flight's full record from its latest delivery. Fails on a null flight ID."""
    flight_id = expr(
        "coalesce(flight_id, raise_error('no flight id in ' || source_path))"
    )
    validated_df = filed.withColumn("flight_id", flight_id)
    return get_first_per_key(validated_df, ["flight_id"], desc("source_path"))


def find_newer_versions(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return incoming flights that are new or from a later file, with the old row in ``replaced``."""
    previous_versions = existing_df.select("flight_id", struct("*").alias("replaced"))
    supersedes = isnull("replaced.source_path") | expr(
        "source_path > replaced.source_path"
    )
    return incoming_df.join(previous_versions, "flight_id", "left").where(supersedes)


def deduplicate_across_files(raw_df: DataFrame) -> DataFrame:
    """Deduplicate rows ignoring ``source_path``, adding the first source path and a copy count."""
    value_cols = [name for name in raw_df.columns if name != "source_path"]
    # Spark uses a sort-based aggregate here. A leading hash key avoids most string comparisons.
    return (
        raw_df.groupBy(xxhash64(*value_cols).alias("hash"), *value_cols)
        .agg(
            F.min("source_path").alias("first_source_path"), count("*").alias("copies")
        )
        .drop("hash")
    )


def build_version_history(
    raw_filed: DataFrame, compare_cols: Sequence[str]
) -> DataFrame:
    """Number each flight's versions and list which of ``compare_cols`` changed in each.

    Duplicates within a file are removed first, so a flight has at most one row per delivered file.
    """
    versions = raw_filed.select("flight_id", "source_path", *compare_cols).distinct()
    window = Window.partitionBy("flight_id").orderBy("source_path")
    version = F.row_number().over(window)
    changed_cols = [
        when(~col(name).eqNullSafe(lag(name).over(window)), name)
        for name in compare_cols
    ]
    return versions.select(
        "flight_id",
        version.alias("version"),
        "source_path",
        lead("source_path").over(window).alias("superseded_by"),
        when(version > 1, concat_ws(",", *changed_cols)).alias("changed"),
    )
