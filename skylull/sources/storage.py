"""File and directory operations on the cluster's Hadoop-compatible file system.

Outputs are written to a hidden staging path and renamed on completion, so partial output is never
visible. Caller-supplied paths are never overwritten or deleted.
"""

import codecs
import posixpath
import tempfile
import zlib
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"


class Storage:
    """File system metadata operations using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()
        self._published: set[str] = set()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def refuse_existing(self, *paths: str) -> None:
        for path in paths:
            if self.exists(path):
                raise FileExistsError(f"output already exists: {path}")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def size_in_bytes(self, path: str) -> int:
        """Return the size of a file, or the total size of a directory tree."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``directory`` that match a glob pattern."""
        fs, hadoop_path = self._locate(f"{directory}/{pattern}")
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def first_data_file(self, root: str) -> str | None:
        """Return the name of the first file at or under ``root`` that Spark would read, if any."""
        fs, hadoop_path = self._locate(root)
        pending = [hadoop_path]
        while pending:
            entries = fs.listStatusIterator(pending.pop())
            while entries.hasNext():
                entry = entries.next()
                name = entry.getPath().getName()
                if not name.startswith(("_", ".")):
                    if entry.isFile():
                        return name
                    pending.append(entry.getPath())
        return None

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(f"output already exists: {target}")
        if not fs.rename(self._path_type(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def can_concatenate(self, directory: str) -> bool:
        """Return whether ``directory`` is on HDFS, where native concat is safe.

        Hadoop's local file system also reports concat support, but loses the first file's bytes.
        """
        return self._locate(directory)[0].getUri().getScheme() == "hdfs"

    def concatenate(self, files: Sequence[str]) -> None:
        """Concatenate ``files`` into the first one. All must be in the same directory."""
        fs, target_path = self._locate(files[0])
        source_paths = self._spark.sparkContext._gateway.new_array(
            self._path_type, len(files) - 1
        )
        for index, file in enumerate(files[1:]):
            source_paths[index] = self._path_type(file)
        fs.concat(target_path, source_paths)

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, such as a marker."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def first_line(self, path: str) -> str | None:
        """Return the first non-empty line of a plain or gzipped file without reading the rest."""
        fs, hadoop_path = self._locate(path)
        decompress = (
            zlib.decompressobj(wbits=31).decompress if path.endswith(".gz") else bytes
        )
        buffer = b""
        with closing(fs.open(hadoop_path)) as stream:
            while b"\n" not in buffer and (chunk := stream.readNBytes(1024)):
                buffer = (
                    (buffer + decompress(chunk))
                    .removeprefix(codecs.BOM_UTF8)
                    .lstrip(b"\r\n")
                )
        return buffer.splitlines()[0].decode() if buffer else None

    def is_finished(self, directory: str) -> bool:
        return self.exists(f"{directory}/{SUCCESS_MARKER}")

    def publish(self, source: str, target: str) -> None:
        """Commit a staged directory: add a success marker if needed and rename it to ``target``."""
        if not self.is_finished(source):
            self.write_text(f"{source}/{SUCCESS_MARKER}", "")
        self.move(source, target)
        self._published.add(target)

    def remove_published(self, path: str) -> None:
        """Delete ``path``, which must be inside a directory published by this instance."""
        if not any(
            path[:end] in self._published
            for end, char in enumerate(path)
            if char == "/"
        ):
            raise PermissionError(f"{path} was not written by this run")
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    @contextmanager
    def staging_in(self, directory: str) -> Iterator[str]:
        """Yield a new hidden staging directory under ``directory`` and delete it on exit."""
        staging = posixpath.join(directory, f"_staging-{uuid4().hex}")
        fs, hadoop_path = self._locate(staging)
        fs.mkdirs(hadoop_path)
        try:
            yield staging
        finally:
            fs.delete(hadoop_path, True)

    @contextmanager
    def staged(self, path: str) -> Iterator[str]:
        """Yield a staging path that is committed to ``path`` only if the block succeeds."""
        self.refuse_existing(path)
        with self.staging_in(posixpath.dirname(path.rstrip("/"))) as staging:
            yield f"{staging}/output"
            self.publish(f"{staging}/output", path)

    def scratch_folder(self) -> str:
        """Create a directory in shared storage that is deleted when the application exits."""
        scratch_dir = f"{self.shared_folder()}/skylull-{uuid4().hex}"
        fs, hadoop_path = self._locate(scratch_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return scratch_dir

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Yield a new directory in shared storage and delete it when the context exits."""
        temp_dir = self.scratch_folder()
        fs, hadoop_path = self._locate(temp_dir)
        try:
            yield temp_dir
        finally:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

    def shared_folder(self) -> str:
        """Return the checkpoint directory shared by all executors.

        If none is configured, only local mode falls back to a temporary directory.
        """
        sc = self._spark.sparkContext
        checkpoint_dir = (
            self._spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="skylull-")
            sc.setCheckpointDir(checkpoint_dir)
        return checkpoint_dir.rstrip("/")

    def _locate(self, path: str):
        hadoop_path = self._path_type(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
