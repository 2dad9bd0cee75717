"""Approximate cosine nearest neighbours via an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each unit vector are quantised separately, and the pair of centroids is its
*cell*. A query probes cells in order of summed distance, using a heap to avoid scoring all pairs,
until it reaches its candidate budget. The candidates are reranked by exact cosine similarity.

The index is a materialized table split into equal-sized *shards*, and a large cell may span several
shards. Queries are routed in blocks to the shards of their cells, so no task holds more than one
shard and one block. Only the codebooks and cell sizes are broadcast, and the settings bound both.

A row is ignored if its id or vector is null, or if the vector is zero, has a null or non-finite
component, or does not have the most common dimension. Duplicate ids keep the lexicographically
smallest vector. Ties go to the smaller id. The result is empty if there are no vectors or queries.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from skylull.llm.ragged import Ragged, lengths_to_offsets, ranges
from skylull.llm.sampling import sample_by_id
from skylull.session import get_shuffle_partitions
from skylull.sources.scratch import Workspace, materialize, materialize_with_metrics

_RESULT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_PROBE_SCHEMA = "vec_id long, vector array<double>, shard long, cells array<int>"


@dataclass(frozen=True)
class IndexSettings:
    """The codebooks are fitted on at most ``sample_rows`` vectors, but every vector is indexed."""

    sample_rows: int = 20_000
    rows_per_cell: int = 8
    max_centroids: int = 256
    min_shard_rows: int = 256
    max_shard_rows: int = 50_000
    block_queries: int = 2_000


@dataclass(frozen=True)
class Codebooks:
    """Two equal-sized sets of centroids, one for each half of a vector."""

    halves: tuple[np.ndarray, np.ndarray]

    def __len__(self) -> int:
        return len(self.halves[0])

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple(
            map(_squared_distances, _normalize_and_split(vectors), self.halves)
        )

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        first_dists, second_dists = self.distances(vectors)
        return (
            first_dists.argmin(axis=1) * len(self) + second_dists.argmin(axis=1)
        ).astype(np.int32)


@dataclass(frozen=True)
class ShardDirectory:
    """Cell-to-shard mapping for entries ordered by cell and split into fixed-size shards."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    shard_rows: int

    def visits(
        self, vectors: np.ndarray, budget: int
    ) -> Iterator[tuple[np.ndarray, Ragged]]:
        """Yield the shards and per-shard cells each query probes to reach ``budget`` candidates."""
        offsets = lengths_to_offsets(self.cell_sizes)
        sizes = self.cell_sizes.tolist()
        for first_dists, second_dists in zip(*self.codebooks.distances(vectors)):
            cells, num_candidates = [], 0
            for cell in iter_cells_by_distance(first_dists, second_dists):
                if sizes[cell]:
                    cells.append(cell)
                    num_candidates += sizes[cell]
                    if num_candidates >= budget:
                        break
            cells = np.sort(cells).astype(np.int32)
            start_shards = offsets[cells] // self.shard_rows
            spans = (offsets[cells + 1] - 1) // self.shard_rows - start_shards + 1
            shards, counts = np.unique(ranges(start_shards, spans), return_counts=True)
            yield shards, Ragged(np.repeat(cells, spans), lengths_to_offsets(counts))

    def budgets_to_reach(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the minimum budget needed for the query to probe each of the given cells."""
        first_dists, second_dists = self.codebooks.distances(query[None])
        cell_dists = np.add.outer(first_dists[0], second_dists[0]).ravel()
        return (cell_dists < cell_dists[cells, None]) @ self.cell_sizes + 1


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. ``entries`` has the columns ``vec_id, vector, cell, shard``."""

    entries: DataFrame
    directory: ShardDirectory
    dimension: int
    settings: IndexSettings


def iter_cells_by_distance(
    first_dists: np.ndarray, second_dists: np.ndarray
) -> Iterator[int]:
    """Yield every cell in ascending order of the summed distance to its two centroids."""
    rows = first_dists.argsort().tolist()
    columns = second_dists.argsort().tolist()
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    heap = [(row_dists[0] + column_dists[0], 0, 0)]
    while heap:
        _, row, column = heapq.heappop(heap)
        yield rows[row] * len(columns) + columns[column]
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))
        if column + 1 < len(columns):
            heapq.heappush(
                heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> MultiIndex:
    """Build a multi-index from rows of ``vec_id`` and ``embedding``."""
    spark = embeddings.sparkSession
    with Workspace(spark) as workspace:
        valid_vectors = workspace.store(_usable(embeddings))
        length_counts = valid_vectors.groupBy(size("vector").alias("length")).count()
        dimension, num_vectors = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        vectors = valid_vectors.where(size("vector") == dimension)
        sample = _to_matrix(
            _sample_vectors(vectors, num_vectors, settings.sample_rows)["vector"],
            dimension,
        )
        num_centroids = min(
            ceil(sqrt(num_vectors / settings.rows_per_cell)), settings.max_centroids
        )
        codebooks = Codebooks(
            tuple(
                _fit_k_means(half, num_centroids)
                for half in _normalize_and_split(sample)
            )
        )

        def assign_cells(batch: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells_of(_to_matrix(batch, dimension)))

        encoded = workspace.store(
            vectors.withColumn("cell", arrow_udf(assign_cells, "int")("vector"))
        )
        cell_counts = encoded.groupBy("cell").count().toArrow()
        sizes = np.zeros(len(codebooks) ** 2, np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        cells = cell_counts.append_column(
            "first", [lengths_to_offsets(sizes)[cell_counts["cell"].to_numpy()]]
        )
        rows_per_partition = ceil(num_vectors / get_shuffle_partitions(spark))
        shard_rows = min(
            max(rows_per_partition, settings.min_shard_rows), settings.max_shard_rows
        )
        position = col("first") + pmod(xxhash64("vec_id"), col("count"))
        shard = call_function("div", position, lit(shard_rows)).alias("shard")
        entries = encoded.join(broadcast(spark.createDataFrame(cells)), "cell")
        entries = materialize(entries.select("vec_id", "vector", "cell", shard))
    return MultiIndex(
        entries, ShardDirectory(codebooks, sizes, shard_rows), dimension, settings
    )


def estimate_rerank_budget(
    index: MultiIndex, k: int, recall: float = 0.98, max_queries: int = 200
) -> int:
    """Estimate how many candidates a query must rerank to reach the target recall at ``k``.

    Ground truth comes from an exhaustive search for at most ``max_queries`` indexed vectors.
    """
    sample = _sample_vectors(
        index.entries, int(index.directory.cell_sizes.sum()), max_queries
    )
    ids = sample["vec_id"].to_numpy()
    vectors = _to_matrix(sample["vector"], index.dimension)
    candidates = index.entries.mapInArrow(
        partial(_scan_exhaustively, ids, vectors, k), _RESULT_SCHEMA
    )
    ground_truth = index.entries.join(
        broadcast(_select_top_k(candidates, k)), "vec_id"
    ).select("query_id", "cell")
    query_ids, cells = (column.to_numpy() for column in ground_truth.toArrow().columns)
    if not len(cells):
        return k + 1
    budgets = [
        index.directory.budgets_to_reach(vector, cells[query_ids == query_id])
        for query_id, vector in zip(ids, vectors)
    ]
    return int(np.quantile(np.concatenate(budgets), recall, method="higher"))


def search(index: MultiIndex, queries: DataFrame, k: int, budget: int) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each ``vec_id, embedding`` query row.

    A query never matches its own id. The result has ``query_id``, a 1-based ``rank``, ``vec_id``
    and the exact cosine similarity as ``score``.
    """
    valid_queries = _usable(queries).where(size("vector") == index.dimension)
    valid_queries, num_queries = materialize_with_metrics(valid_queries, count("*"))
    num_blocks = max(ceil(num_queries / index.settings.block_queries), 1)
    route = partial(
        _route_queries, index.directory, index.dimension, max(budget, k + 1)
    )
    probes = valid_queries.repartition(
        get_shuffle_partitions(queries.sparkSession), "vec_id"
    )
    probes = probes.mapInArrow(route, _PROBE_SCHEMA)
    probes = probes.withColumn("block", pmod(F.hash("vec_id"), lit(num_blocks)))
    entries = index.entries.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    dimension = index.dimension

    def rerank(group_probes: pa.Table, group_entries: pa.Table) -> pa.Table:
        return _rerank(group_probes, group_entries, dimension, k)

    cogrouped = probes.groupBy("shard", "block").cogroup(
        entries.groupBy("shard", "block")
    )
    return _select_top_k(cogrouped.applyInArrow(rerank, _RESULT_SCHEMA), k)


def _usable(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    is_valid = (
        col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < float("inf"))
    )
    return (
        vectors.where(is_valid).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def _sample_vectors(vectors: DataFrame, num_vectors: int, max_rows: int) -> pa.Table:
    return sample_by_id(
        vectors.select("vec_id", "vector"), "vec_id", num_vectors, max_rows
    ).toArrow()


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(score_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").where(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimension)


def _normalize_and_split(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 2, axis=1
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += (centroids**2).sum(axis=1)
    distances += (points**2).sum(axis=1, keepdims=True)
    return distances


def _fit_k_means(
    points: np.ndarray, num_centroids: int, iterations: int = 12
) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, initialised from distinct points where possible."""
    if not len(points):
        return points
    unique_points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = unique_points[np.arange(num_centroids) % len(unique_points)]
    for _ in range(iterations):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    return centroids


def _route_queries(
    directory: ShardDirectory,
    dimension: int,
    budget: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not directory.cell_sizes.any():
        return
    for batch in batches:
        probes = directory.visits(_to_matrix(batch["vector"], dimension), budget)
        for row, (shards, cells) in enumerate(probes):
            copies = batch.take(np.full(len(shards), row)).append_column(
                "shard", pa.array(shards)
            )
            yield copies.append_column("cells", cells.to_lists())


class _Candidates:
    """In-memory index entries with precomputed norms, for ranking against multiple queries."""

    def __init__(self, entries: pa.Table | pa.RecordBatch, dimension: int) -> None:
        self._ids = entries["vec_id"].to_numpy()
        self._vectors = _to_matrix(entries["vector"], dimension)
        self._norms = np.linalg.norm(self._vectors, axis=1)

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        k: int,
        rows: np.ndarray | slice = slice(None),
    ) -> pa.RecordBatch:
        # Unlike a matrix product, einsum rounds all rows identically, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", self._vectors[rows], query)
        scores /= self._norms[rows] * np.linalg.norm(query)
        is_not_query = self._ids[rows] != query_id
        ids = self._ids[rows][is_not_query]
        scores = scores[is_not_query]
        if len(ids) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            ids = ids[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort((ids, -scores))[:k]
        return pa.record_batch(
            [np.full(len(top_k), query_id), ids[top_k], scores[top_k]],
            _RESULT_ARROW_SCHEMA,
        )


def _rerank(probes: pa.Table, entries: pa.Table, dimension: int, k: int) -> pa.Table:
    candidates = _Candidates(entries, dimension)
    entry_cells = entries["cell"].to_numpy()
    ids = probes["vec_id"].to_numpy()
    queries = _to_matrix(probes["vector"], dimension)
    results = [
        candidates.nearest(
            query_id, query, k, np.flatnonzero(np.isin(entry_cells, cells.values))
        )
        for query_id, query, cells in zip(ids, queries, probes["cells"])
    ]
    return pa.Table.from_batches(results, _RESULT_ARROW_SCHEMA).combine_chunks()


def _scan_exhaustively(
    ids: np.ndarray, queries: np.ndarray, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = _Candidates(batch, queries.shape[1])
        results = [
            candidates.nearest(query_id, query, k)
            for query_id, query in zip(ids, queries)
        ]
        yield from pa.Table.from_batches(
            results, _RESULT_ARROW_SCHEMA
        ).combine_chunks().to_batches()
