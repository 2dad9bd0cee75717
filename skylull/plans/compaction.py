"""Compact each folder's CSV files into a single ``<folder>.csv`` with one header.

Large folders are aligned and written in parallel as part files, which are then concatenated. The
input files are left unchanged.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    get,
    isnull,
    lit,
    pmod,
    posexplode_outer,
    regexp_replace,
    repeat,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_csv,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from skylull.functions.csv_text import quote
from skylull.functions.paths import decode_uri, file_name, folder_name, is_csv_file
from skylull.operators.reshaping import stack
from skylull.sources.batches import AppendTable, BatchFolder
from skylull.sources.csv_files import CsvFiles
from skylull.sources.files import list_files, write_named_files
from skylull.sources.scratch import (
    materialize_lookup,
    broadcast_if_few_rows,
    materialize_with_metrics,
)
from skylull.sources.storage import SUCCESS_MARKER, Storage
from skylull.sources.tables import CSV_DIALECT, literal_table, read_csv

PART_BYTES = 128 * 1024**2

_LINE_SCHEMA = "dataset string, part bigint, is_data boolean, text string"


def compact_folders(files: CsvFiles, output: str, part_bytes: int = PART_BYTES) -> None:
    """Merge delivered files into the new folder ``output``, aligning their columns by name.

    A merged header is the union of the folder's headers, in order of first appearance.
    """
    with Storage(files.heads.sparkSession).staged(output) as folder:
        _write_merged(_align_lines(files, part_bytes), folder)


def load_merged_files(spark: SparkSession, output: str) -> CsvFiles:
    """Load all merged files under ``output``, regardless of dataset name."""
    return CsvFiles.listed(
        list_files(spark, [output]), file_name("file_path") != SUCCESS_MARKER
    )


def merged_dataset_name() -> Column:
    """Extract the dataset name from a merged file's path."""
    return regexp_replace(file_name("file_path"), r"\.csv\z", "")


def merge_result_sets(
    spark: SparkSession, source: str, names: Sequence[str], output: str
) -> None:
    """Merge the named report folders under ``source``.

    A report's part files share one header and, unlike delivered files, may have multiline values.
    """
    storage = Storage(spark)
    folders_by_header = defaultdict(list)
    header_lines = []
    for name in names:
        folder = f"{source}/{name}"
        header = storage.first_line(storage.matching(folder, "*.csv")[0])
        folders_by_header[header].append(folder)
        header_lines.append((name, 0, False, header))

    lines = [literal_table(spark, header_lines, _LINE_SCHEMA)]
    data_line_exprs = {
        "dataset": decode_uri(folder_name("_metadata.file_path")),
        "part": shiftrightunsigned(xxhash64("_metadata.file_path"), 1),
        "is_data": lit(True),
        "text": to_csv(struct("*"), CSV_DIALECT),
    }
    for header, folders in folders_by_header.items():
        df = read_csv(
            spark, folders, ", ".join(f"`{c}` string" for c in header.split(","))
        )
        lines.append(
            df.select(*(value.alias(name) for name, value in data_line_exprs.items()))
        )
    with storage.staged(output) as folder:
        _write_merged(stack(lines), folder)


class MergedFolders:
    """Merged files under ``<folder>/merged``, refreshed incrementally as new files arrive.

    A dataset with new files is rebuilt from its folder and swapped in before those files are
    recorded as processed. If a run fails in between, the retry simply rebuilds the same file.
    """

    def __init__(
        self, spark: SparkSession, folder: str, part_bytes: int = PART_BYTES
    ) -> None:
        self._spark = spark
        self._output = f"{folder}/merged"
        self._part_bytes = part_bytes
        self._batches = BatchFolder(spark, f"{folder}/record")
        self._record = AppendTable(self._batches, "files", "file_path string")

    def refresh(self, root: str) -> DataFrame:
        """Merge new files under ``root`` and return each dataset's columns, file and row counts."""
        processed_files = self._record.read().withColumn("is_known", lit(True))
        listing = list_files(self._spark, [root]).join(
            processed_files, "file_path", "left"
        )
        files, new_file_count = materialize_with_metrics(
            listing.withColumns(
                {
                    "dataset": folder_name("file_path"),
                    "chosen": is_csv_file("file_path"),
                    "is_new": is_csv_file("file_path") & isnull("is_known"),
                }
            ),
            count_if("is_new"),
        )
        Storage(self._spark).make_folder(self._output)
        if new_file_count:
            changed_datasets = broadcast_if_few_rows(
                files.where("is_new").select("dataset").distinct(), new_file_count
            )
            source_files = CsvFiles.listed(
                files.join(changed_datasets, "dataset", "semi"), col("chosen")
            )
            _write_merged(_align_lines(source_files, self._part_bytes), self._output)
            with self._batches.commit() as batch:
                self._record.append(files.where("is_new"), batch)
        return self._account(files)

    def _account(self, files: DataFrame) -> DataFrame:
        merged_files = load_merged_files(self._spark, self._output)
        dataset = merged_dataset_name().alias("dataset")
        headers = merged_files.headers().select(dataset, "header")
        row_counts = (
            merged_files.records(lambda df: df.select("*", dataset))
            .groupBy("dataset")
            .count()
        )
        return (
            stack([files.select("dataset", "chosen", "is_new"), headers, row_counts])
            .groupBy("dataset")
            .agg(
                count_if("chosen").alias("files_merged"),
                count_if("is_new").alias("new_files"),
                count_if(~col("chosen")).alias("files_skipped"),
                sort_array(flatten(collect_list("header"))).alias("column_names"),
                zeroifnull(F.sum("count")).alias("row_count"),
            )
        )


def _write_merged(lines: DataFrame, folder: str) -> None:
    contents = lines.select(
        concat("dataset", lit(".csv")).alias("name"),
        "part",
        col("is_data").alias("place"),
        concat("text", lit("\n")).alias("content"),
    )
    write_named_files(contents, folder)


def _align_lines(files: CsvFiles, part_bytes: int) -> DataFrame:
    layouts = materialize_lookup(_plan_merged_layouts(files.headers(), part_bytes))
    # Quote a single empty field, because CSV readers skip blank lines.
    return (
        _build_header_lines(layouts)
        .unionByName(_build_data_lines(files, layouts))
        .replace("", '""', "text")
    )


def _plan_merged_layouts(headers: DataFrame, part_bytes: int) -> DataFrame:
    """Return ``dataset, columns, parts``: each folder's merged header and number of write tasks."""
    header_fields = headers.select(
        folder_name("file_path").alias("dataset"),
        "file_path",
        "size_bytes",
        posexplode_outer("header").alias("position", "name"),
    )
    dataset_columns = header_fields.groupBy("dataset", "name").agg(
        F.min(struct("file_path", "position")).alias("first_mention"),
        F.sum(when(col("position") == 0, col("size_bytes"))).alias("size_bytes"),
    )
    return dataset_columns.groupBy("dataset").agg(
        sort_array(collect_list(struct("first_mention", "name")))["name"].alias(
            "columns"
        ),
        ceil(F.sum("size_bytes") / part_bytes).alias("parts"),
    )


def _build_header_lines(layouts: DataFrame) -> DataFrame:
    return layouts.select(
        "dataset",
        lit(0).alias("part"),
        lit(False).alias("is_data"),
        array_join(transform("columns", lambda name: quote(name)), ",").alias("text"),
    )


def _build_data_lines(files: CsvFiles, layouts: DataFrame) -> DataFrame:
    """Align lines to the merged header: pad those already in column order and rebuild the rest."""

    def locate_columns(headers: DataFrame) -> DataFrame:
        offsets = transform("columns", lambda name: array_position("header", name) - 1)
        header_is_prefix = F.slice("columns", 1, size("header")) == col("header")
        return (
            headers.withColumn("dataset", folder_name("file_path"))
            .join(layouts, "dataset")
            .withColumn("offsets", offsets.cast("array<int>"))
            .withColumn(
                "fields_in_place", when(header_is_prefix, size("header")).otherwise(0)
            )
        )

    # If only the lambda used ``fields``, Spark would inline it and split the line for each column.
    reordered_line = array_join(
        transform("offsets", lambda offset: get("fields", offset)), ",", ""
    )
    padded_line = concat("line", repeat(lit(","), size("offsets") - size("fields")))
    is_aligned = size("fields") <= col("fields_in_place")
    return files.records(locate_columns).select(
        "dataset",
        pmod(xxhash64("file_path", "line"), "parts").alias("part"),
        lit(True).alias("is_data"),
        when(is_aligned, padded_line).otherwise(reordered_line).alias("text"),
    )
