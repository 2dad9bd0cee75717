"""Readers for the two raw flight feeds, stored as Parquet or as folders of delivered CSV files.

The *tracked* feed lists flights detected by ground receivers. The *filed* feed lists flight plans
with their actual times. Raw rows keep timestamps as strings; ``source_path`` is their source file.
"""

import csv
import posixpath
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    sort_array,
    substr,
    substring_index,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from skylull.functions.csv_text import get_field, first_line
from skylull.functions.paths import decode_uri, file_name, plain_path
from skylull.operators.reshaping import stack
from skylull.sources.csv_files import CsvFiles
from skylull.sources.files import list_files, read_file_heads, escape_glob
from skylull.sources.storage import SUCCESS_MARKER, Storage
from skylull.sources.tables import empty_table, detect_format, literal_table
from skylull.sources.task_files import CODECS, HADOOP_CODECS

# Per-file planning pays off up to this many files. Beyond that, a single scan is well balanced,
# since Spark assigns only a few dozen files to each task.
MAX_PLANNED_FILES = 2000


@dataclass(frozen=True)
class Feed:
    """A feed's column types, required columns and header aliases."""

    columns: Mapping[str, str]
    required: tuple[str, ...]
    header_aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        columns = {**self.columns, "source_path": "string"}
        return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())

    def positions_in(self, header: Sequence[str]) -> dict[str, int]:
        """Map normalised column names to header positions. "AC Type" becomes ``ac_type``."""
        positions = {}
        for position, raw_name in enumerate(header):
            name = re.sub("[^a-z0-9]+", "_", raw_name.lower()).strip("_")
            positions.setdefault(self.header_aliases.get(name, name), position)
        return positions

    def check_header(self, header: Sequence[str], path: str) -> None:
        missing = [
            name for name in self.required if name not in self.positions_in(header)
        ]
        if missing:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")

    def values(self, header: Sequence[str], fields: Sequence[Column]) -> list[Column]:
        """Map ``fields`` to the feed's typed columns by header name. Missing columns are null."""
        by_name = {
            name: fields[position]
            for name, position in self.positions_in(header).items()
        }
        return [
            by_name.get(name, lit(None)).try_cast(data_type).alias(name)
            for name, data_type in self.columns.items()
        ]


TRACKED = Feed(
    columns={
        "callsign": "string",
        "icao24": "string",
        "registration": "string",
        "typecode": "string",
        "origin": "string",
        "destination": "string",
        "firstseen": "string",
        "lastseen": "string",
    },
    required=("origin", "destination", "typecode", "firstseen", "lastseen"),
)
FILED = Feed(
    columns={
        "flight_id": "bigint",
        "adep": "string",
        "adep_latitude": "double",
        "adep_longitude": "double",
        "ades": "string",
        "ades_latitude": "double",
        "ades_longitude": "double",
        "filed_off_block_time": "string",
        "filed_arrival_time": "string",
        "actual_off_block_time": "string",
        "actual_arrival_time": "string",
        "ac_type": "string",
        "ac_operator": "string",
        "ac_registration": "string",
        "icao_flight_type": "string",
        "market_segment": "string",
        "requested_fl": "double",
        "actual_distance_nm": "double",
    },
    required=(
        "adep",
        "ades",
        "ac_type",
        "filed_off_block_time",
        "filed_arrival_time",
        "actual_off_block_time",
        "actual_arrival_time",
    ),
    header_aliases={
        "ectrl_id": "flight_id",
        "statfor_market_segment": "market_segment",
        "actual_distance_flown_nm": "actual_distance_nm",
    },
)
FEEDS = {"tracked": TRACKED, "filed": FILED}


def read_feed(
    spark: SparkSession, path: str, feed: Feed, multi_line: bool = False
) -> DataFrame:
    """Read a feed's raw rows with its declared schema."""
    if detect_format(spark, path) == "parquet":
        return spark.read.schema(feed.schema).parquet(path)
    return read_feed_csv(spark, path, feed, multi_line)


def read_feed_csv(
    spark: SparkSession, folder: str, feed: Feed, multi_line: bool = False
) -> DataFrame:
    """Read every file under a folder as a feed CSV, resolving columns by each file's own header.

    A file's name determines only its compression codec. Empty files and ``_SUCCESS`` markers are
    skipped, and any other non-feed file raises an error that names it. With ``multi_line``, quoted
    values may contain line breaks, but files can no longer be split across tasks.

    Spark applies one header per scan, so each distinct header gets its own scan. Tasks read the
    first line of every file to find them, whereas schema inference would need a full pass.
    """
    header_groups = _group_files_by_header(spark, folder).collect()
    scans = [empty_table(spark, feed.schema)]
    for header_line, is_hidden, files in header_groups:
        header = next(csv.reader([header_line]))
        feed.check_header(header, files[0])
        if is_hidden and multi_line:
            raise ValueError(
                f"{files[0]} has a hidden name, so it can only be read line by line"
            )
        if is_hidden:
            fields = [get_field(col("fields"), lit(i + 1)) for i in range(len(header))]
            columns = *feed.values(header, fields), col("file_path").alias(
                "source_path"
            )
            scans.append(CsvFiles.at(spark, files).records().select(*columns))
        else:
            plan_per_file = len(files) <= MAX_PLANNED_FILES
            scan_groups = _group_files_by_codec(files) if plan_per_file else [files]
            for paths in (
                scan_groups if header_groups[1:] or scan_groups[1:] else [[folder]]
            ):
                reader = spark.read.option("multiLine", multi_line)
                escaped_paths = [escape_glob(path) for path in paths]
                scans.append(
                    scan_feed_files(reader, escaped_paths, header, feed, plan_per_file)
                )
    return stack(scans)


def scan_feed_files(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    header: Sequence[str],
    feed: Feed,
    broadcast_paths: bool = False,
) -> DataFrame:
    """Read a feed's raw rows from CSV files with the given header. Any other header is an error.

    For batch reads of few files, ``broadcast_paths`` decodes each path once in a broadcast lookup
    table instead of once per row.
    """
    raw = reader.option("recursiveFileLookup", True).csv(
        paths,
        _build_string_schema(header),
        header=True,
        escape='"',
        enforceSchema=False,
    )
    columns = feed.values(
        header, [col(f"`{name.replace('`', '``')}`") for name in raw.columns]
    )
    df = raw.select(*columns, col("_metadata.file_path").alias("uri"))
    path = plain_path("uri")
    if broadcast_paths:
        uris = {(uri.replace(":///", ":/", 1),) for uri in raw.inputFiles()}
        uri_lookup = literal_table(raw.sparkSession, sorted(uris), "uri string")
        df = df.join(broadcast(uri_lookup.withColumn("path", path)), "uri", "left")
        path = coalesce("path", path)
    return df.select(*feed.columns, path.alias("source_path"))


def _group_files_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Group files by header line. Hidden files, which Spark scans skip, are grouped separately."""
    files = list_files(spark, [folder]).where(
        ~file_name("uri").startswith(SUCCESS_MARKER)
    )
    needs_hadoop_codec = regexp_extract("uri", r"\.\w+\z", 0).isin(*HADOOP_CODECS)
    relative_path = substr("uri", length(lit(Storage(spark).qualified(folder))) + 1)
    is_hidden = relative_path.rlike("/[_.]") | file_name("uri").rlike(r"\A[_.]")
    files = files.withColumn("chosen", is_hidden | ~needs_hadoop_codec)
    heads = read_file_heads(files).select("uri", "body")
    if scan_paths := [
        escape_glob(file.uri) for file in files.where("NOT chosen").collect()
    ]:
        lines = spark.read.text(scan_paths).where(col("value") != "")
        by_file = lines.withColumn("place", monotonically_increasing_id()).groupBy(
            decode_uri(col("_metadata.file_path"))
        )
        heads = heads.union(by_file.agg(min_by("value", "place")))
    header_line = substring_index(first_line(col("body")), "\r", 1).alias("line")
    return (
        heads.groupBy(header_line, is_hidden)
        .agg(sort_array(collect_list("uri")))
        .where(col("line").isNotNull())
    )


def _group_files_by_codec(files: list[str]) -> list[list[str]]:
    """Group files by compression codec for separate scans, with uncompressed files last.

    Spark packs files into tasks by on-disk size. Next to uncompressed files, compressed ones would
    look small and end up in one task, although they are the slowest to read.
    """
    by_codec = {suffix: [] for suffix in (*CODECS, *HADOOP_CODECS)}
    uncompressed = []
    for file in files:
        by_codec.get(posixpath.splitext(file)[1], uncompressed).append(file)
    return [group for group in (*by_codec.values(), uncompressed) if group]


def _build_string_schema(header: Sequence[str]) -> StructType:
    """Build an all-string schema, replacing empty and duplicate column names as Spark requires."""
    lower_names = [name.lower() for name in header]
    names = [
        (
            name
            if name and lower_names.index(name.lower()) == position
            else f"_c{position}"
        )
        for position, name in enumerate(header)
    ]
    return StructType([StructField(name, StringType()) for name in names])
