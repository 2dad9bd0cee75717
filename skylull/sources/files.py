"""Read files as rows and write rows to named files. File I/O runs in tasks, not on the driver."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from skylull.functions.csv_text import first_line
from skylull.functions.paths import decode_uri, file_name
from skylull.operators.reshaping import stack
from skylull.session import get_shuffle_partitions
from skylull.sources import task_files
from skylull.sources.scratch import (
    materialize_lookup,
    materialize,
    materialize_with_metrics,
)
from skylull.sources.storage import Storage
from skylull.sources.tables import literal_table

CHUNK_BYTES = 4 * 1024 * 1024
# Above this many paths, Spark plans a scan by running a listing job with one task per path.
FILE_COUNT_THRESHOLD = 32


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``uri, file_path, size_bytes`` for every file at or under the given paths.

    Globs are not expanded. Empty files and names starting with '_' or '.' are included; only
    checksums and uncommitted output are skipped. Each directory level is listed in parallel.
    """
    storage = Storage(spark)
    pending = literal_table(
        spark, [(storage.qualified(path),) for path in paths], "uri string"
    )
    list_fn, levels = task_files.describe_paths, []
    while True:
        entries = pending.mapInArrow(
            list_fn, "uri string, size_bytes long, is_folder boolean"
        )
        entries, num_dirs = materialize_with_metrics(entries, count_if("is_folder"))
        levels.append(entries.where(~col("is_folder")))
        if not num_dirs:
            return stack(levels).select(
                "uri", uri_to_path("uri").alias("file_path"), "size_bytes"
            )
        pending = entries.where("is_folder").repartition(
            min(num_dirs, get_shuffle_partitions(spark))
        )
        list_fn = task_files.list_folders


def uri_to_path(uri: Column | str) -> Column:
    """Strip the scheme and host from a listed file's URI."""
    return regexp_replace(uri, r"\A\w+:(//[^/]*)?", "")


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def read_heads_and_chunks(
    files: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return ``read_file_heads`` rows for all files and ``read_file_chunks`` rows for ``chosen``.

    Spark's text source splits and decompresses the files whose names it accepts. Those names are
    collected to the driver, where planning a small file's scan costs more than reading it. So
    unless there are few files, those that fit in one chunk are read directly in tasks, as are file
    heads and files with unsupported names.
    """
    is_scannable = col("chosen") & (col("size_bytes") > 0) & _has_scannable_name()
    needs_hadoop_codec = is_scannable & _file_extension().isin(
        *task_files.HADOOP_CODECS
    )
    should_scan = is_scannable
    if files.where(is_scannable).count() > FILE_COUNT_THRESHOLD:
        should_scan = needs_hadoop_codec | (
            is_scannable & (col("size_bytes") > chunk_bytes)
        )
    scan_files = dict(
        files.where(should_scan).select("uri", needs_hadoop_codec).collect()
    )

    heads = read_file_heads(files.where(~needs_hadoop_codec))
    if hadoop_codec_uris := [uri for uri in scan_files if scan_files[uri]]:
        scanned_heads = _scan_heads(files.sparkSession, hadoop_codec_uris)
        compressed = files.where(needs_hadoop_codec).withColumn(
            "source", _normalise_uri(col("uri"))
        )
        heads = heads.unionByName(
            compressed.join(scanned_heads, "source", "left").drop("source")
        )
    chunks = read_file_chunks(files.where(col("chosen") & ~should_scan), chunk_bytes)
    # A scan terminates a file's last line, so append a newline to keep both read paths consistent.
    chunks = chunks.withColumn(
        "body", concat("body", when(is_scannable, "\n").otherwise(""))
    )
    if scan_files:
        chunks = chunks.unionByName(
            _scan_chunks(heads, should_scan, list(scan_files), chunk_bytes)
        )
    return heads, chunks


def read_file_heads(files: DataFrame) -> DataFrame:
    """Read each ``chosen`` file into ``body``, up to and including its first non-empty line."""
    return _with_body(files, task_files.read_heads)


def read_file_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return one row per chunk of lines, with the file's head and those lines as ``body``.

    Uncompressed files are split across tasks. A compressed file must be read by a single task.
    """
    is_compressed = lower(_file_extension()).isin(*task_files.CODECS)
    split_size = when(is_compressed, 2**62).otherwise(chunk_bytes)
    splits = (
        files.where(col("size_bytes") > 0)
        .withColumn(
            "start", explode(sequence(lit(0), col("size_bytes") - 1, split_size))
        )
        .withColumn("stop", col("start") + split_size)
    )
    return _with_body(splits, partial(task_files.read_chunks, chunk_bytes)).drop(
        "start", "stop"
    )


def write_named_files(contents: DataFrame, folder: str, head: str = "") -> None:
    """Write one file per ``name``, with its ``content`` ordered by ``part`` and ``place``.

    Parts are written in parallel, then concatenated without copying if the file system supports it,
    and otherwise by one task per file. Each file is published with a single rename, overwriting any
    existing file. Part 0 of each file starts with ``head``.
    """
    spark = contents.sparkSession
    storage = Storage(spark)
    df = contents.selectExpr("name", "bigint(part)", "place", "binary(content)")
    sorted_df = _repartition_for_reads(df, "name", "part").sortWithinPartitions(
        "name", "part", "place"
    )
    with storage.staging_in(storage.qualified(folder)) as staging_dir:
        write_fn = partial(task_files.write_parts, staging_dir, head.encode())
        parts = sorted_df.mapInArrow(write_fn, "name string, part long, uri string")
        uris = sort_array(collect_list(struct("part", "uri")))["uri"].alias("uris")
        files = _repartition_for_reads(parts, "name").groupBy("name").agg(uris)
        if storage.can_concatenate(staging_dir):
            files = materialize(files)
            for file in files.where(size("uris") > 1).toLocalIterator():
                storage.concatenate(file.uris)
            files = files.withColumn("uris", F.slice("uris", 1, 1))
        concat_fn = partial(
            task_files.join_parts, staging_dir, storage.qualified(folder)
        )
        files.mapInArrow(concat_fn, "name string").write.format("noop").mode(
            "append"
        ).save()


def _file_extension() -> Column:
    return regexp_extract("uri", r"\.\w+\z", 0)


def _has_scannable_name() -> Column:
    """Check whether Spark can scan a file with this name.

    Spark skips hidden files. Hadoop rejects colons and does not recognise some codec suffixes.
    """
    unsupported = lower(_file_extension()).isin(
        *task_files.CODECS
    ) & ~_file_extension().isin(".gz", ".bz2")
    return ~file_name("uri").rlike(r"\A[_.]|:|\._COPYING_\z") & ~unsupported


def _normalise_uri(uri: Column) -> Column:
    """Collapse repeated slashes so that URIs from listings and scans match."""
    return regexp_replace(uri, "/+", "/")


def _scan_line_blocks(
    spark: SparkSession, uris: Sequence[str], chunk_bytes: int
) -> DataFrame:
    """Return ``source, start, opens_split, lines`` for each block of non-empty lines in a split."""
    paths = [escape_glob(uri) for uri in uris]
    text = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    lines = text.where(~col("value").isin("", "\r")).select(
        col("_metadata.file_path").alias("name"),
        col("_metadata.file_block_start").alias("part"),
        col("value").cast("binary").alias("content"),
    )
    chunk_fn = partial(task_files.gather_lines, chunk_bytes)
    blocks = lines.mapInArrow(
        chunk_fn, "name string, part long, opens_part boolean, lines binary"
    )
    return blocks.select(
        _normalise_uri(decode_uri(col("name"))).alias("source"),
        col("part").alias("start"),
        col("opens_part").alias("opens_split"),
        col("lines").cast("string"),
    )


def _scan_heads(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Return ``source, body`` with the first non-empty line of each non-splittable file."""
    blocks = _scan_line_blocks(spark, uris, CHUNK_BYTES).where("opens_split")
    return blocks.select(
        "source", concat(first_line(col("lines")), lit("\n")).alias("body")
    )


def _scan_chunks(
    heads: DataFrame, should_scan: Column, uris: Sequence[str], chunk_bytes: int
) -> DataFrame:
    """Prepend the file's head to each scanned block, unless it already contains the header."""
    blank_bytes = octet_length(regexp_extract("body", r"\A\uFEFF?(?:\r?\n)++", 0))
    location_cols = {"source": _normalise_uri(col("uri")), "header_start": blank_bytes}
    files = materialize_lookup(heads.where(should_scan).withColumns(location_cols))
    # A split reads lines that begin after its start offset. The first split also reads offset 0.
    starts_before_header = col("start") < greatest("header_start", lit(1))
    head = when(col("opens_split") & starts_before_header, "").otherwise(col("body"))
    blocks = _scan_line_blocks(heads.sparkSession, uris, chunk_bytes).join(
        files, "source"
    )
    return blocks.withColumn("body", concat(head, "lines")).select(*heads.columns)


def _repartition_for_reads(df: DataFrame, *key_cols: str) -> DataFrame:
    """Pin the partition count to prevent size-based coalescing: rows are small, but I/O is slow."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *key_cols)


def _with_body(files: DataFrame, read_fn) -> DataFrame:
    schema = StructType([*files.schema, StructField("body", BinaryType())])
    bodies = _repartition_for_reads(files, *files.columns).mapInArrow(read_fn, schema)
    return bodies.withColumn("body", col("body").cast("string"))
