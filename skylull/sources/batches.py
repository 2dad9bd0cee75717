"""Mutable Parquet tables, stored as a folder of numbered batches.

A batch is a ``batch=<number>`` folder with a subfolder for each table partition it modifies, and a
manifest of the subfolders that currently make up each table. It is committed with a single rename,
so its tables are updated atomically and an interrupted job can safely be rerun. An update reads
and writes only the affected partitions.
"""

import json
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, pmod, sequence, struct
from pyspark.sql.types import StructType

from skylull.functions.times import DAY_SECONDS
from skylull.operators.reshaping import stack
from skylull.operators.versions import get_first_per_key
from skylull.sources.storage import Storage
from skylull.sources.tables import empty_table

MANIFEST_FILE = "_tables.json"
DAYS_PER_PARTITION = 28
IDS_PER_PARTITION = 10_000_000
# Partition numbers wrap around at this limit, so outliers cannot create unlimited folders.
MAX_PARTITIONS = 2048

# Table name -> partition -> subfolders, oldest first.
Manifest = dict[str, dict[str, list[str]]]


@dataclass(frozen=True)
class Ranges:
    """Range partitioning on an integer SQL expression, with ``width`` values per range."""

    value: str
    width: int = 1

    @classmethod
    def of_days(cls, timestamp_expr: str, days: int = DAYS_PER_PARTITION) -> "Ranges":
        return cls(f"unix_seconds({timestamp_expr})", days * DAY_SECONDS)

    def partition(self) -> Column:
        return pmod(self._range(0), lit(MAX_PARTITIONS))

    def touched_by(self, df: DataFrame, before: int = 0, after: int = 0) -> set[int]:
        """Return the partitions that overlap ``[value - before, value + after]`` for any row."""
        range_ids = df.select(
            explode(sequence(self._range(-before), self._range(after)))
        )
        partitions = range_ids.select(
            pmod(range_ids[0], lit(MAX_PARTITIONS))
        ).distinct()
        return {partition for (partition,) in partitions.collect()}

    def _range(self, offset: int) -> Column:
        return expr(f"(coalesce({self.value}, 0) + {offset}) DIV {self.width}")


class Batch(NamedTuple):
    """A batch that is being written."""

    name: str
    folder: str
    manifest: Manifest
    written: set[str]


class BatchFolder:
    """The root folder of the batches. Supports concurrent readers and a single writer.

    A writer deletes its own subfolders once two consecutive batches no longer reference them, which
    gives readers time to finish. Orphans from earlier runs are listed by ``unused``, not deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._storage = Storage(spark)
        self._written: set[str] = set()

    def has(self, batch_id: int) -> bool:
        return self._storage.exists(f"{self.path}/{_batch_name(batch_id)}")

    def manifest(self) -> Manifest:
        return self._manifest_before(self._count())

    @contextmanager
    def commit(self) -> Iterator[Batch]:
        """Yield the next batch and commit it if the block succeeds."""
        batch_id = self._count()
        name = _batch_name(batch_id)
        manifest = self._manifest_before(batch_id)
        referenced = _referenced_subfolders(manifest)
        with self._storage.staged(f"{self.path}/{name}") as staging_dir:
            batch = Batch(name, staging_dir, manifest, set())
            yield batch
            self._storage.write_text(
                f"{staging_dir}/{MANIFEST_FILE}", json.dumps(manifest)
            )
        referenced |= _referenced_subfolders(manifest)
        self._written |= batch.written
        for subfolder in self._written - referenced:
            self._storage.remove_published(f"{self.path}/{subfolder}")
        self._written &= referenced

    def unused(self) -> list[str]:
        """List the subfolders that no table references any more, relative to this folder."""
        paths = self._storage.matching(self.path, "batch=*/*/part=*")
        subfolders = {"/".join(path.split("/")[-3:]) for path in paths}
        return sorted(subfolders - _referenced_subfolders(self.manifest()))

    def _count(self) -> int:
        """Count batches by exponential search. IDs are contiguous, so no listing is needed."""
        count, step = 0, 1
        while step:
            if self.has(count + step - 1):
                count, step = count + step, step * 2
            else:
                step //= 2
        return count

    def _manifest_before(self, batch_id: int) -> Manifest:
        if not batch_id:
            return {}
        path = f"{self.path}/{_batch_name(batch_id - 1)}/{MANIFEST_FILE}"
        return json.loads(self._storage.read_text(path))


@dataclass(frozen=True)
class _Table:
    """Base class for batch tables. Without ``ranges``, a table has a single partition."""

    batches: BatchFolder
    name: str
    schema: str
    ranges: Ranges | None = field(default=None, kw_only=True)

    @property
    def _stored_schema(self) -> str:
        return self.schema

    def _live(self, partitions: Collection[int] | None) -> list[list[str]]:
        """Return the current paths of each given partition, or of every partition if ``None``."""
        return [
            [f"{self.batches.path}/{subfolder}" for subfolder in subfolders]
            for partition, subfolders in self.batches.manifest()
            .get(self.name, {})
            .items()
            if partitions is None or int(partition) in partitions
        ]

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        spark, paths = self.batches.spark, list(paths)
        if not paths:
            return empty_table(spark, self._stored_schema)
        return spark.read.schema(self._stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _store(
        self, df: DataFrame, batch: Batch, replacing: Collection[int] = ()
    ) -> list[int]:
        """Clear the ``replacing`` partitions, append ``df`` and return the partitions written."""
        table_dir = f"{self.name}.whole" if replacing else self.name
        df = df.to(StructType.fromDDL(self._stored_schema))
        if self.ranges:
            df = df.withColumn("part", self.ranges.partition()).hint(
                "rebalance", "part"
            )
            df.write.partitionBy("part").parquet(f"{batch.folder}/{table_dir}")
        else:
            df.write.parquet(f"{batch.folder}/{table_dir}/part=0")

        layout = batch.manifest.setdefault(self.name, {})
        for partition in replacing:
            layout.pop(str(partition), None)
        names = Storage(self.batches.spark).names_in(f"{batch.folder}/{table_dir}")
        written = [
            int(name.removeprefix("part="))
            for name in names
            if name.startswith("part=")
        ]
        for partition in written:
            subfolder = f"{batch.name}/{table_dir}/part={partition}"
            layout.setdefault(str(partition), []).append(subfolder)
            batch.written.add(subfolder)
        return written


@dataclass(frozen=True)
class AppendTable(_Table):
    """A table without a key that supports appends and partition overwrites."""

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        return self._scan(chain.from_iterable(self._live(partitions)))

    def append(self, df: DataFrame, batch: Batch) -> None:
        self._store(df, batch)

    def replace(self, partitions: Collection[int], df: DataFrame, batch: Batch) -> None:
        """Overwrite the given partitions with ``df``, ignoring rows from other partitions."""
        self._store(
            df.where(self.ranges.partition().isin(*partitions)), batch, partitions
        )

    def appended_in(self, batch: Batch) -> DataFrame:
        """Read the rows appended in an uncommitted batch."""
        return self._scan([f"{batch.folder}/{self.name}"])


@dataclass(frozen=True)
class KeyedTable(_Table):
    """A merge-on-read upsert table with one row per key. The key must determine the partition.

    A partition consists of a base and later deltas. Reads sort only the deltas and drop the base
    rows they supersede. A partition with more than ``max_changes`` deltas is compacted.
    """

    key: Sequence[str]
    max_changes: int = 8

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        return self._resolve(self._live(partitions)).drop("removed")

    def upsert(self, df: DataFrame, batch: Batch) -> None:
        """Upsert rows, which must have unique keys. A row with ``removed`` true deletes its key."""
        if "removed" not in df.columns:
            df = df.withColumn("removed", lit(False))
        changed = self._store(df, batch)
        layout = batch.manifest[self.name]
        to_compact = [
            part for part in changed if len(layout[str(part)]) > self.max_changes + 1
        ]
        if to_compact:
            changes = self._scan(
                f"{batch.folder}/{self.name}/part={part}" for part in to_compact
            )
            compacted = self._overlay(self._resolve(self._live(to_compact)), changes)
            self._store(compacted, batch, replacing=to_compact)

    def add(self, increments: DataFrame, batch: Batch) -> None:
        """Add the non-key columns to the stored values and upsert the sums. Keys must be unique."""
        existing = self.read(
            self.ranges.touched_by(increments) if self.ranges else None
        )
        measures = [name for name in increments.columns if name not in self.key]
        totals = (
            stack([increments.withColumn("touched", lit(True)), existing])
            .groupBy(*self.key)
            .agg(
                F.max("touched").alias("touched"),
                *(F.sum(c).alias(c) for c in measures),
            )
        )
        self.upsert(totals.where("touched"), batch)

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, removed boolean"

    def _resolve(self, partition_paths: list[list[str]]) -> DataFrame:
        base = self._scan(paths[0] for paths in partition_paths).where(~col("removed"))
        delta_paths = [path for paths in partition_paths for path in paths[1:]]
        if not delta_paths:
            return base
        changes = self._scan(delta_paths).withColumn("file", col("_metadata.file_path"))
        return self._overlay(
            base, get_first_per_key(changes, self.key, desc("file")).drop("file")
        )

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        key = struct(*self.key)
        unchanged = base.join(
            changes.select(key.alias("changed")), key == col("changed"), "anti"
        )
        return unchanged.unionByName(changes.where(~col("removed")))


def _batch_name(batch_id: int) -> str:
    return f"batch={batch_id:010d}"


def _referenced_subfolders(manifest: Manifest) -> set[str]:
    return {
        name
        for table in manifest.values()
        for names in table.values()
        for name in names
    }
