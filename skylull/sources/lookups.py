"""Manually maintained lookup tables: regions, aircraft types and the lockdown calendar."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    to_timestamp,
    try_to_timestamp,
)

from skylull.functions.csv_text import BYTE_ORDER_MARK, quote
from skylull.functions.periods import Period
from skylull.functions.times import CALENDAR_DATE_FORMAT
from skylull.operators.calendar import Calendar
from skylull.operators.reshaping import stack
from skylull.sources.storage import Storage
from skylull.sources.tables import broadcast_if_small, detect_format


@dataclass(frozen=True)
class LookupFile:
    """Schema and CSV format of a lookup table."""

    columns: tuple[str, ...]
    types: tuple[str, ...]
    header: tuple[str, ...]
    separator: str
    line_end: str = "\n"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {dtype}" for name, dtype in zip(self.columns, self.types)
        )


REGIONS = LookupFile(
    columns=("icao", "country"),
    types=("string", "string"),
    header=("ICAO", "Country"),
    separator=";",
    line_end="\r\n",
)
AIRCRAFT = LookupFile(
    columns=("code", "model", "passengers"),
    types=("string", "string", "int"),
    header=("Code", "Model", "Passengers"),
    separator=";",
)
LOCKDOWNS = LookupFile(
    columns=("lockdown_name", "start_date", "end_date"),
    types=("string", "string", "string"),
    header=("lockdown_name", "start_date", "end_date"),
    separator=",",
)


def read_lookup(spark: SparkSession, path: str, lookup: LookupFile) -> DataFrame:
    """Read a lookup table from Parquet or CSV.

    CSV columns are matched by name, case-insensitively. A missing column raises ``ValueError``.
    """
    if detect_format(spark, path) == "parquet":
        return spark.read.schema(lookup.schema).parquet(path)
    raw_df = spark.read.csv(
        path, header=True, sep=lookup.separator, escape='"', multiLine=True
    )
    header = [
        name.removeprefix(BYTE_ORDER_MARK).strip('" ').lower()
        for name in raw_df.columns
    ]
    missing = [name for name in lookup.columns if name not in header]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return raw_df.select(
        *(
            raw_df[header.index(name)].cast(dtype).alias(name)
            for name, dtype in zip(lookup.columns, lookup.types)
        )
    )


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``icao, country`` lookup, with a broadcast hint if it is small."""
    return broadcast_if_small(read_lookup(spark, path, REGIONS), path)


def read_aircraft(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``code, model, passengers`` lookup, with a broadcast hint if it is small."""
    return broadcast_if_small(read_lookup(spark, path, AIRCRAFT), path)


def read_lockdowns(spark: SparkSession, path: str) -> DataFrame:
    """``lockdown_name, start_date, end_date``.

    An unreadable date is an error, so that a typing mistake cannot quietly remove a lockdown.
    """
    return read_lookup(spark, path, LOCKDOWNS).withColumns(
        {name: _parse_date_strict(col(name)) for name in ("start_date", "end_date")}
    )


def read_calendar(spark: SparkSession, path: str) -> Calendar:
    """Collect the lockdown periods into a ``Calendar`` for use as study parameters."""
    rows = read_lockdowns(spark, path).collect()
    return Calendar(Period(name or "", start, end) for name, start, end in rows)


def lookup_entries(
    spark: SparkSession, regions_path: str, aircraft_path: str, lockdowns_path: str
) -> DataFrame:
    """Union all three lookups into one typed DataFrame for inspecting the values jobs will read."""
    regions_df = read_lookup(spark, regions_path, REGIONS).toDF("entry", "description")
    aircraft_df = read_lookup(spark, aircraft_path, AIRCRAFT).withColumnsRenamed(
        {"code": "entry", "model": "description"}
    )
    lockdowns_df = read_lockdowns(spark, lockdowns_path).select(
        col("lockdown_name").alias("entry"),
        to_timestamp("start_date").alias("start_time"),
        to_timestamp("end_date").alias("end_time"),
    )
    tables = {"regions": regions_df, "aircraft": aircraft_df, "lockdowns": lockdowns_df}
    return stack(
        df.select(lit(name).alias("lookup"), "*") for name, df in tables.items()
    )


def write_lookup_file(df: DataFrame, path: str, lookup: LookupFile) -> None:
    """Export a lookup as a single CSV file with a byte-order mark, for manual editing."""
    spark = df.sparkSession
    storage = Storage(spark)
    storage.refuse_existing(path)
    fields = [
        quote(col(name).cast("string"), lookup.separator) for name in lookup.columns
    ]
    header = BYTE_ORDER_MARK + lookup.separator.join(lookup.header)
    lines_df = (
        spark.range(1, numPartitions=1)
        .select(lit(0).alias("place"), lit(header).alias("line"))
        .union(df.select(lit(1), concat_ws(lookup.separator, *fields)))
    )
    with storage.staging_in(path.rpartition("/")[0]) as staging:
        sorted_df = (
            lines_df.coalesce(1).sortWithinPartitions("place", "line").select("line")
        )
        sorted_df.write.text(f"{staging}/lines", lineSep=lookup.line_end)
        (part_file,) = storage.matching(staging, "lines/part-*")
        storage.move(part_file, path)


def _parse_date_strict(date_str: Column) -> Column:
    parsed = try_to_timestamp(date_str, lit(CALENDAR_DATE_FORMAT)).cast("date")
    error_msg = concat(
        lit("unreadable calendar date: "), coalesce(date_str, lit("(none)"))
    )
    return coalesce(parsed, raise_error(error_msg))
