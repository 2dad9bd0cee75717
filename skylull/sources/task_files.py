"""List, read and write files from within Spark tasks using Arrow file systems.

Spark's built-in readers skip empty files and names starting with '_' or '.', and its writers
generate their own file names. Scans are also planned file by file on the driver. These functions
are for jobs affected by those limitations. Each consumes and yields Arrow batches for use with
``mapInArrow``; a ``uri`` is a Hadoop-style path string.
"""

import bz2
import codecs
import gzip
import io
import os
import posixpath
import re
import sys
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext
from functools import cache
from itertools import chain, groupby, pairwise
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

CODECS = {
    ".gz": "gzip",
    ".gzip": "gzip",
    ".bz2": "bz2",
    ".zst": "zstd",
    ".zstd": "zstd",
}
# These codecs use Hadoop-specific framing, which only Spark's readers can decode.
HADOOP_CODECS = (".deflate", ".snappy", ".lz4")
# Non-data files from Hadoop, Spark and this library: checksums, logs and uncommitted output.
IGNORED_NAME_PATTERN = re.compile(
    r"\..*\.crc|_temporary|_spark_metadata|_staging-\w{32}|.*\._COPYING_"
)
_ENTRY_SCHEMA = pa.schema(
    {"uri": pa.string(), "size_bytes": pa.int64(), "is_folder": pa.bool_()}
)
_URI_PATTERN = re.compile(r"(?:(\w+):(//[^/]*)?)?(.*)", re.DOTALL)
_FOLDERS_PER_TASK = 256
_FILES_PER_BATCH = 1000
_STAGING_FOLDERS = 64
_COPY_BUFFER_BYTES = 8 * 1024 * 1024

_connections: dict[tuple, tuple[FileSystem, str]] = {}


def resolve_filesystem(uri: str, *, mapped: bool = False) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for ``uri``. Connections are cached within a task."""
    scheme, host, path = _URI_PATTERN.fullmatch(uri).groups()
    if (cache_key := (scheme, host, mapped)) not in _connections:
        _connections[cache_key] = _connect(*cache_key)
    fs, root = _connections[cache_key]
    return fs, os.path.abspath(path) if scheme in (None, "file") else root + path


def list_folders(batches: Batches) -> Iterator[pa.RecordBatch]:
    """List files recursively. Subdirectories beyond the per-task limit are yielded unvisited."""
    pending, files = (
        deque(uri for batch in batches for uri in batch["uri"].to_pylist()),
        [],
    )
    for _ in range(len(pending) + _FOLDERS_PER_TASK):
        if not pending:
            break
        dir_uri = pending.popleft()
        fs, path = resolve_filesystem(dir_uri)
        infos = fs.get_file_info(FileSelector(path))
        entries = [
            _make_entry(f"{dir_uri}/{name}", i)
            for i in infos
            if _is_data(name := i.base_name)
        ]
        pending += [entry["uri"] for entry in entries if entry["is_folder"]]
        files += [entry for entry in entries if not entry["is_folder"]]
        if len(files) >= _FILES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(files, _ENTRY_SCHEMA)
            files = []
    unvisited_dirs = [{"uri": uri, "is_folder": True} for uri in pending]
    yield pa.RecordBatch.from_pylist(files + unvisited_dirs, _ENTRY_SCHEMA)


def describe_paths(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Like ``list_folders``, but also accepts file paths. A missing path raises an error."""
    for batch in batches:
        entries = [
            _make_entry(uri, _get_file_info(uri)) for uri in batch["uri"].to_pylist()
        ]
        entry_batch = pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
        yield entry_batch.filter(pc.invert(entry_batch["is_folder"]))
        yield from list_folders([entry_batch.filter(entry_batch["is_folder"])])


def read_heads(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Add a ``body`` column with each ``chosen`` file's bytes through its first non-empty line."""
    for batch in batches:
        headers = []
        for file in batch.select(["uri", "chosen"]).to_pylist():
            if file["chosen"]:
                with _open_input(file["uri"]) as stream:
                    headers.append(_read_header(stream))
            else:
                headers.append(None)
        yield batch.append_column("body", pa.array(headers, pa.binary()))


def read_chunks(chunk_bytes: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Read the lines starting in the byte range ``[start, stop)`` into ``body`` chunks.

    Each chunk is prefixed with the file's header.
    """
    for batch in batches:
        row_indices, chunks, buffered_bytes = [], [], 0
        for row_index, split in enumerate(
            batch.select(["uri", "start", "stop"]).to_pylist()
        ):
            for chunk in _read_body_chunks(chunk_bytes, **split):
                row_indices.append(row_index)
                chunks.append(chunk)
                buffered_bytes += len(chunk)
                if buffered_bytes > chunk_bytes:
                    yield batch.take(row_indices).append_column(
                        "body", pa.array(chunks)
                    )
                    row_indices, chunks, buffered_bytes = [], [], 0
        if row_indices:
            yield batch.take(row_indices).append_column("body", pa.array(chunks))


def gather_lines(chunk_bytes: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows by ``name, part`` and join their ``content`` into ``lines`` chunks."""
    prev_key = None
    for batch in batches:
        chunks = []
        for key, contents in _runs(batch):
            stream = io.BytesIO(b"\n".join(contents) + b"\n")
            while lines := stream.read(chunk_bytes) + stream.readline():
                chunks.append(
                    {
                        "name": key[0],
                        "part": key[1],
                        "opens_part": key != prev_key,
                        "lines": lines,
                    }
                )
                prev_key = key
        if chunks:
            yield pa.RecordBatch.from_pylist(chunks)


def write_parts(
    staging: str, head: bytes, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows by ``name, part`` and write each group's ``content`` to a part file.

    The extension of ``name`` selects the codec. Compressed parts can be concatenated directly.
    Names are hashed across subdirectories, since file creation is serialized within a directory.
    """
    part_files, ensure_dir = [], cache(_make_folder)
    for (name, part), runs in groupby(
        chain.from_iterable(map(_runs, batches)), lambda run: run[0]
    ):
        shard_dir = f"{staging}/{zlib.crc32(name.encode()) % _STAGING_FOLDERS}"
        ensure_dir(shard_dir)
        part_files.append(
            {"name": name, "part": part, "uri": f"{shard_dir}/{uuid4().hex}"}
        )
        with _open_output(part_files[-1]["uri"], _detect_codec(name)) as sink:
            if head and part == 0:
                sink.write(head)
            for _, contents in runs:
                sink.write(b"".join(contents))
    if part_files:
        yield pa.RecordBatch.from_pylist(part_files)


def join_parts(staging: str, folder: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Concatenate each file's parts (``uris``) and move the result to ``folder/<name>``.

    Safe to retry: multiple parts are copied again, and a single part already moved is skipped.
    """
    ensure_dir = cache(_make_folder)
    for batch in batches:
        for file in batch.to_pylist():
            merged_uri = file["uris"][0]
            target = f"{folder}/{file['name']}"
            if len(file["uris"]) > 1:
                merged_uri = f"{staging}/{uuid4().hex}"
                _concatenate_files(file["uris"], merged_uri)
            fs, staged_path = resolve_filesystem(merged_uri)
            if (
                fs.get_file_info(staged_path).is_file
                or not _get_file_info(target).is_file
            ):
                ensure_dir(posixpath.dirname(target))
                fs.move(staged_path, resolve_filesystem(target)[1])
        yield batch.select(["name"])


def _connect(
    scheme: str | None, host: str | None, mapped: bool
) -> tuple[FileSystem, str]:
    if scheme in (None, "file"):
        return LocalFileSystem(use_mmap=mapped), ""
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{host or '//'}/"
    )
    return fs, root.rstrip("/")


def _is_data(name: str) -> bool:
    return not IGNORED_NAME_PATTERN.fullmatch(name)


def _make_folder(uri: str) -> None:
    fs, path = resolve_filesystem(uri)
    fs.create_dir(path)


def _get_file_info(uri: str) -> pa.fs.FileInfo:
    fs, path = resolve_filesystem(uri)
    return fs.get_file_info(path)


def _make_entry(uri: str, info: pa.fs.FileInfo) -> dict:
    if (file_type := info.type) == FileType.NotFound:
        raise FileNotFoundError(f"input does not exist: {uri}")
    return {
        "uri": uri,
        "size_bytes": info.size,
        "is_folder": file_type == FileType.Directory,
    }


@contextmanager
def _open_input(uri: str) -> Iterator[io.BufferedReader]:
    fs, path = resolve_filesystem(uri)
    codec = _detect_codec(path)
    try:
        if path.endswith(HADOOP_CODECS):
            raise OSError("only Spark's own readers know its compression")
        source = (
            fs.open_input_stream(path, codec) if codec else fs.open_input_file(path)
        )
        with io.BufferedReader(source) as stream:
            yield stream
    except OSError as exc:
        raise OSError(f"{uri} cannot be read: {exc}") from exc


def _detect_codec(path: str) -> str | None:
    return CODECS.get(posixpath.splitext(path)[1].lower())


@contextmanager
def _open_output(uri: str, codec: str | None = None) -> Iterator[BinaryIO]:
    """Open an output stream, optionally compressed.

    Uses the standard library for gzip and bzip2, since Arrow would use their slowest level.
    """
    fs, path = resolve_filesystem(uri)
    compressor = {"gzip": gzip.open, "bz2": bz2.open}.get(codec)
    with fs.open_output_stream(path, None if compressor else codec) as file:
        with (
            compressor(file, "wb", compresslevel=1) if compressor else nullcontext(file)
        ) as sink:
            yield sink


def _read_header(stream: io.BufferedReader) -> bytes:
    lines = [stream.readline()]
    while lines[-1].removeprefix(codecs.BOM_UTF8 * (len(lines) == 1)) in (
        b"\n",
        b"\r\n",
    ):
        lines.append(stream.readline())
    return b"".join(lines)


def _read_body_chunks(
    chunk_bytes: int, uri: str, start: int, stop: int
) -> Iterator[bytes]:
    with _open_input(uri) as stream:
        header = _read_header(stream)
        offset = len(header)
        if start > offset:
            offset = stream.seek(start - 1) + len(stream.readline())
        while offset < stop and (lines := stream.read(min(stop - offset, chunk_bytes))):
            if not lines.endswith(b"\n"):
                lines += stream.readline()
            offset += len(lines)
            yield header + lines


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], Iterable[bytes]]]:
    names, parts = batch["name"], batch["part"]
    contents = batch["content"].to_numpy(zero_copy_only=False)
    ends = {
        end
        for key in (names, parts)
        for end in pc.run_end_encode(key).run_ends.to_pylist()
    }
    for start, stop in pairwise([0, *sorted(ends)]):
        yield (names[start].as_py(), parts[start].as_py()), contents[start:stop]


def _concatenate_files(sources: Iterable[str], target: str) -> None:
    with _open_output(target) as sink:
        for source in sources:
            with _open_input(source) as stream:
                while block := stream.read(_COPY_BUFFER_BYTES):
                    sink.write(block)
