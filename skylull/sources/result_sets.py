"""Named result sets, each stored as a CSV directory ``<name>`` or a merged file ``<name>.csv``."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, when

from skylull.functions.paths import decode_uri, file_name, folder_name
from skylull.operators.reshaping import stack
from skylull.sources.storage import Storage
from skylull.sources.tables import empty_table, literal_table, read_csv_with_aliases

COUNT_SCHEMA = "result_set string, row_count bigint"


def read_result_sets(
    spark: SparkSession,
    directory: str,
    name_filter: Callable[[str], bool],
    schema: str,
    column_aliases: Mapping[str, str],
) -> DataFrame:
    """Read the result sets matching ``name_filter`` in one scan, adding a ``result_set`` column."""
    paths = _list_result_set_paths(spark, directory, name_filter)
    if not paths:
        return empty_table(spark, f"{schema}, result_set string")
    df = read_csv_with_aliases(spark, list(paths), schema, column_aliases)
    return df.withColumn(
        "result_set", _result_set_name("_metadata.file_path", paths.values())
    )


def count_rows_per_file(
    spark: SparkSession, directory: str, names: Collection[str]
) -> DataFrame:
    """Return ``result_set, row_count`` per file of the named sets, whose schemas may differ."""
    paths = _list_result_set_paths(spark, directory, names.__contains__)
    if not paths:
        return empty_table(spark, COUNT_SCHEMA)
    df = spark.read.csv(list(paths), "first_field string", escape='"', multiLine=True)
    file_counts_df = df.groupBy(col("_metadata.file_path").alias("file_uri")).count()
    return file_counts_df.select(
        _result_set_name("file_uri", paths.values()).alias("result_set"),
        (col("count") - 1).alias("row_count"),
    )


def count_rows(names: Sequence[str], *counts: DataFrame) -> DataFrame:
    """Sum ``row_count`` by ``result_set``, defaulting to zero for each of ``names``."""
    spark = counts[0].sparkSession
    zeros = literal_table(spark, [(name, 0) for name in names], COUNT_SCHEMA)
    return (
        stack([zeros, *counts])
        .groupBy("result_set")
        .agg(F.sum("row_count").alias("row_count"))
    )


def count_stored_rows(name: str, stored_df: DataFrame) -> DataFrame:
    """Map each row of a stored table to a count of 1, as input for ``count_rows``."""
    return stored_df.select(lit(name).alias("result_set"), lit(1).alias("row_count"))


def _list_result_set_paths(
    spark: SparkSession, directory: str, name_filter: Callable[[str], bool]
) -> dict[str, str]:
    names = {
        entry: entry.removesuffix(".csv")
        for entry in Storage(spark).names_in(directory)
    }
    return {
        f"{directory}/{entry}": name
        for entry, name in names.items()
        if name_filter(name)
    }


def _result_set_name(file_uri: str, names: Collection[str]) -> Column:
    file_stem, dir_name = (
        regexp_replace(decode_uri(name), r"\.csv\z", "")
        for name in (file_name(file_uri), folder_name(file_uri))
    )
    return when(file_stem.isin(*names), file_stem).otherwise(dir_name)
