"""Collections of CSV files in which each file has its own header.

A collection is a directory tree, a list of files, or an archive table with one row per file. All
ignore a byte-order mark and empty lines, accept LF and CRLF, and treat a file's first line as its
header. Each record is one line, so quoted fields cannot contain line breaks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, octet_length, posexplode, when

from skylull.functions import csv_text
from skylull.functions.paths import is_csv_file
from skylull.operators.selection import filter_without_pushdown
from skylull.sources.files import CHUNK_BYTES, read_heads_and_chunks, list_files

ARCHIVE_SCHEMA = "file_path string, modified_at timestamp, body string"

FileTransform = Callable[[DataFrame], DataFrame]


def _identity(files: DataFrame) -> DataFrame:
    return files


@dataclass(frozen=True)
class CsvFiles:
    """A collection of CSV files, represented as two DataFrames.

    Both have ``file_path, size_bytes, chosen`` and a ``body`` that starts with the header.
    ``heads`` has one row per file. ``chunks`` contains each line of the selected files once. Every
    chunk repeats its file's header, so no join is needed to match lines to their header.
    """

    heads: DataFrame
    chunks: DataFrame

    @classmethod
    def archived(cls, archive: DataFrame) -> "CsvFiles":
        """Load small files stored as rows of an archive table, selecting the CSV files."""
        size = octet_length("body").cast("long").alias("size_bytes")
        files = archive.select(
            "file_path", size, is_csv_file("file_path").alias("chosen"), "body"
        )
        return cls(files, files.where("chosen"))

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, chunk_bytes: int = CHUNK_BYTES
    ) -> "CsvFiles":
        """Load the files under ``root`` recursively, selecting the CSV files."""
        return cls.listed(
            list_files(spark, [root]), is_csv_file("file_path"), chunk_bytes
        )

    @classmethod
    def at(cls, spark: SparkSession, paths: Sequence[str]) -> "CsvFiles":
        """Load all files at or under the given paths, regardless of file name."""
        return cls.listed(list_files(spark, paths), lit(True))

    @classmethod
    def listed(
        cls, listing: DataFrame, is_selected: Column, chunk_bytes: int = CHUNK_BYTES
    ) -> "CsvFiles":
        files = listing.select(
            "uri", "file_path", "size_bytes", is_selected.alias("chosen")
        )
        heads, chunks = read_heads_and_chunks(files, chunk_bytes)
        return cls(heads.drop("uri"), chunks.drop("uri"))

    def with_header_size(self, num_fields: int) -> "CsvFiles":
        """Keep only the files whose header has exactly ``num_fields`` fields."""
        matches = (
            F.size(csv_text.split_fields(csv_text.first_line(col("body"))))
            == num_fields
        )
        return CsvFiles(self.heads.where(matches), self.chunks.where(matches))

    def inventory(self) -> DataFrame:
        """Return ``file_path, size_bytes, header`` per file. Unselected files have no header."""
        return _with_header(self.heads, lit(True)).drop("body")

    def headers(self) -> DataFrame:
        """Return ``file_path, size_bytes, header`` for the selected files that have a header."""
        return _with_header(self.heads.where("chosen"), isnotnull("first_line")).drop(
            "body"
        )

    def records(self, file_transform: FileTransform = _identity) -> DataFrame:
        """Return one row per data line, with file columns and ``fields`` from ``split_fields``.

        ``file_transform`` filters or adds columns to the ``headers`` rows before the lines are
        exploded, so header processing is not repeated for each line.
        """
        lines = posexplode(csv_text.split_lines(col("body"))).alias(
            "line_number", "line"
        )
        return (
            file_transform(_with_header(self.chunks, isnotnull("first_line")))
            .select("*", lines)
            .where(col("line_number") > 0)
            .withColumn("fields", csv_text.split_fields(col("line")))
            .drop("body", "line_number")
        )


def _with_header(files: DataFrame, condition: Column) -> DataFrame:
    first_line = when(col("chosen"), csv_text.first_line(col("body")))
    header = csv_text.parse_header(col("first_line")).alias("header")
    filtered = filter_without_pushdown(
        files.withColumn("first_line", first_line), condition
    )
    return filtered.select("file_path", "size_bytes", header, "body")
