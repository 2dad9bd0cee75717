"""Write tables as Parquet or CSV with headers, and read them back with an explicit schema."""

from collections.abc import Mapping, Sequence
from typing import Literal
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from skylull.sources.storage import Storage

TableFormat = Literal["csv", "parquet"]

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
MAX_ROWS_PER_CSV_PART = 2_000_000

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITING = {**CSV_DIALECT, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# With a nullValue that never occurs, an unquoted empty field reads as null and "" as an empty string.
_CSV_READING = {
    **CSV_DIALECT,
    "nullValue": "\0",
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def detect_format(spark: SparkSession, path: str) -> TableFormat:
    """Detect Parquet or CSV from the extension of ``path``, falling back to a file under it."""
    if path.rstrip("/").endswith(".parquet"):
        return "parquet"
    storage = Storage(spark)
    if not storage.exists(path):
        raise FileNotFoundError(f"input does not exist: {path}")
    return (
        "parquet"
        if (storage.first_data_file(path) or "").endswith(".parquet")
        else "csv"
    )


def is_small(spark: SparkSession, path: str) -> bool:
    """Return whether a stored table is small enough to broadcast."""
    return Storage(spark).size_in_bytes(path) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, path: str) -> DataFrame:
    """Add a broadcast hint if the table's size on disk is within the threshold.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(table) if is_small(table.sparkSession, path) else table


def write_parquet(table: DataFrame, path: str) -> DataFrame:
    """Write a table to a new path as Parquet and read it back."""
    spark = table.sparkSession
    with Storage(spark).staged(path) as staging:
        table.write.parquet(staging)
    return spark.read.schema(table.schema).parquet(path)


def write_csv(
    table: DataFrame, path: str, *, append: bool = False, single_file: bool = False
) -> DataFrame:
    """Write a table as a directory of CSV files with headers and read the directory back.

    Values round-trip exactly, including whitespace, microseconds and '' versus null. An existing
    directory raises an error unless ``append`` is set. Use ``single_file`` for aggregated reports.
    """
    spark = table.sparkSession
    writer = _csv_writer(table.repartition(1) if single_file else table, single_file)
    if append:
        writer.mode("append").csv(path)
    else:
        with Storage(spark).staged(path) as staging:
            writer.csv(staging)
    return read_csv(spark, [path], table.schema)


def write_table(table: DataFrame, path: str, table_format: TableFormat) -> DataFrame:
    """Write a table to a new path in the given format and read it back."""
    return {"csv": write_csv, "parquet": write_parquet}[table_format](table, path)


def write_csv_folders(
    table: DataFrame,
    base_dir: str,
    names: Sequence[str],
    *,
    append: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Partition a table into CSV directories ``base_dir/<name>`` in one pass and read them back.

    The ``folder`` column is the partition key and is not stored. Exactly the directories in
    ``names`` are written; an empty partition gets a header-only file. New directories are committed
    atomically. Appends add files one at a time and are not idempotent: a rerun duplicates them.
    """
    spark = table.sparkSession
    storage = Storage(spark)
    targets = {name: f"{base_dir}/{name}" for name in names}
    if not append:
        storage.refuse_existing(*targets.values())
    schema = table.drop("folder").schema
    writer = _csv_writer(
        table.repartition("folder") if single_file else table, single_file
    )
    with storage.staging_in(base_dir) as staging:
        root = f"{staging}/split"
        writer.partitionBy("folder").csv(root)
        partitions = {
            unquote(entry.partition("=")[2]): entry for entry in storage.names_in(root)
        }
        for name, target in targets.items():
            source = f"{root}/{partitions.get(name, name)}"
            if not storage.exists(target):
                if name not in partitions:
                    storage.write_text(
                        f"{source}/part-00000.csv", ",".join(schema.names) + "\n"
                    )
                storage.publish(source, target)
            elif name in partitions:
                _move_csv_files(storage, source, target)
    return read_csv(spark, list(targets.values()), schema)


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read CSV written by this module, failing if a header or value does not match the schema."""
    if not paths:
        return empty_table(spark, schema)
    return spark.read.schema(schema).options(**_CSV_READING).csv(list(paths))


def read_csv_with_aliases(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    other_names: Mapping[str, str],
) -> DataFrame:
    """Like ``read_csv``, with ``other_names`` mapping header aliases to schema column names."""
    files = map(unquote, spark.read.text(list(paths)).inputFiles())
    header = next(filter(None, map(Storage(spark).first_line, files)), "").split(",")
    renames = {alias: name for alias, name in other_names.items() if alias in header}
    alias_by_name = {name: alias for alias, name in renames.items()}
    source_fields = [
        StructField(alias_by_name.get(field.name, field.name), field.dataType)
        for field in StructType.fromDDL(schema)
    ]
    return read_csv(spark, paths, StructType(source_fields)).withColumnsRenamed(renames)


def read_committed_table(
    spark: SparkSession,
    path: str,
    schema: str,
    other_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet or CSV table, failing if its write was not committed.

    Streaming output is always readable, since its metadata log lists the committed files.
    """
    storage = Storage(spark)
    if not storage.exists(path):
        raise FileNotFoundError(f"the stored table is missing: {path}")
    if not storage.is_finished(path) and not storage.exists(f"{path}/_spark_metadata"):
        raise FileNotFoundError(f"the stored table is unfinished: {path}")
    if detect_format(spark, path) == "parquet":
        return spark.read.schema(schema).parquet(path)
    return read_csv_with_aliases(spark, [path], schema, other_names or {})


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return literal_table(spark, [], schema)


def _csv_writer(table: DataFrame, single_file: bool) -> DataFrameWriter:
    max_rows_per_file = 0 if single_file else MAX_ROWS_PER_CSV_PART
    return table.write.options(**_CSV_WRITING, maxRecordsPerFile=max_rows_per_file)


def _move_csv_files(storage: Storage, source: str, target: str) -> None:
    for name in storage.names_in(source):
        if name.endswith(".csv"):
            storage.move(f"{source}/{name}", f"{target}/{name}")
