"""MinHash signatures and an LSH forest for generating candidate pairs of similar sets.

Each tree reads the signature from a different offset, and a set's path in that tree is the sequence
of values read. Sorting by path makes the sets with the longest common prefixes adjacent (Bawa,
Condie and Ganesan, 2005). A *region* is an LSH bucket: all sets whose paths match to ``min_depth``.

The search depth adapts to the region size. If a region has at most ``leaf_size`` members, all of
its pairs are candidates. In a larger (*crowded*) region, each set is paired with the adjacent sets
in path order, and keeps only the neighbours with the longest common prefixes across all trees.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, explode, inline, row_number, when

from skylull.llm.ragged import Ragged
from skylull.llm.texts import combine_hashes
from skylull.sources.scratch import Workspace

# Levels past min_depth are packed one byte each into a 64-bit integer used as the path's sort key.
DEEPER_LEVELS = 8
_NEIGHBOUR_SCHEMA = "node long, neighbour long, depth int, crowded boolean"


@dataclass(frozen=True)
class LSHForest:
    trees: int = 32
    min_depth: int = 5
    leaf_size: int = 8
    deepest_neighbours: int = 2
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no region (by default, 3e-6 at 0.8)."""
        return (1 - similarity**self.min_depth) ** self.trees

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Compute the MinHash matrix, with one row per permutation and one column per set."""
        num_hashes = self.trees * self.min_depth
        factors = (
            np.random.default_rng(self.seed).integers(0, 2**32, num_hashes, np.uint32)
            | 1
        )
        hashes = sets.values.astype(np.uint32)
        return np.array(
            [sets.with_values(hashes * factor).reduce(np.minimum) for factor in factors]
        )

    def paths(self, sets: Ragged) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each set's region hash and branch (packed path suffix) for every tree."""
        signatures = self.signatures(sets).astype(np.uint64)
        starts = np.arange(self.trees) * self.min_depth

        def get_level(depth: int) -> np.ndarray:
            return signatures.take(starts + depth, axis=0, mode="wrap")

        tree_ids = np.broadcast_to(
            starts.astype(np.uint64)[:, None], (self.trees, len(sets))
        )
        regions = combine_hashes([tree_ids, *map(get_level, range(self.min_depth))])
        branches = np.zeros_like(regions)
        for depth in range(self.min_depth, self.min_depth + DEEPER_LEVELS):
            branches = branches << 8 | get_level(depth) & 0xFF
        offsets = np.arange(len(sets) + 1) * self.trees
        return tuple(
            Ragged(part.T.ravel().view(np.int64), offsets).to_lists()
            for part in (regions, branches)
        )


class CandidatePairs(NamedTuple):
    """Candidate ``(node, neighbour)`` pairs, and the nodes that belong to crowded regions."""

    pairs: DataFrame
    crowded_nodes: DataFrame


def find_candidate_pairs(
    nodes: DataFrame, forest: LSHForest, workspace: Workspace
) -> CandidatePairs:
    """Generate candidate pairs from rows of ``node``, ``regions`` and ``branches``.

    Each node generates a bounded number of pairs, regardless of how many nodes are similar to it.
    """
    path = inline(arrays_zip("regions", "branches")).alias("region", "branch")
    entries = nodes.select("node", path)
    region_sizes = (
        nodes.select(explode("regions").alias("region")).groupBy("region").count()
    )
    is_crowded = (col("count") > forest.leaf_size).alias("crowded")
    shared_regions = workspace.store(
        region_sizes.where(col("count") > 1).select("region", is_crowded)
    )
    colliding_entries = workspace.store(entries.join(shared_regions, "region"))

    # Keep each leaf in one partition, but let crowded regions span partitions to avoid skew.
    split_keys = [when(col("crowded"), col(name)) for name in ("branch", "node")]
    sorted_entries = colliding_entries.repartitionByRange(
        "region", *split_keys
    ).sortWithinPartitions("region", "branch", "node")
    neighbours = workspace.store(
        sorted_entries.mapInArrow(partial(_scan, forest), _NEIGHBOUR_SCHEMA)
    )
    workspace.discard(shared_regions, colliding_entries)

    leaf_pairs = neighbours.where(~col("crowded")).select("node", "neighbour")
    crowded_pairs = neighbours.where("crowded")
    depth_window = Window.partitionBy("node").orderBy(
        F.max("depth").desc(), "neighbour"
    )
    deepest_pairs = (
        crowded_pairs.where(col("node") != col("neighbour"))
        .groupBy("node", "neighbour")
        .agg(row_number().over(depth_window).alias("place"))
        .where(col("place") <= forest.deepest_neighbours)
    )
    return CandidatePairs(
        leaf_pairs.union(deepest_pairs.drop("place")),
        crowded_pairs.select("node").distinct(),
    )


def _scan(
    forest: LSHForest, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan sorted entries, emitting all pairs in a leaf and adjacent pairs in a crowded region.

    Entries in crowded regions are also paired with themselves, so that they are reported even when
    they have no neighbour in their partition.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        entries = pa.concat_batches([*carryover, batch])
        node, region, branch, is_crowded = (
            entries[name].to_numpy(zero_copy_only=False)
            for name in ("node", "region", "branch", "crowded")
        )
        for lag in range(max(forest.leaf_size, 2)):
            indices = np.arange(max(len(entries) - len(batch), lag), len(entries))
            is_valid_lag = np.where(is_crowded[indices], lag <= 1, lag >= 1)
            indices = indices[is_valid_lag & (region[indices] == region[indices - lag])]
            symmetric = indices[is_crowded[indices] & (lag == 1)]
            left = np.append(indices, symmetric - 1)
            right = np.append(indices - lag, symmetric)
            yield pa.record_batch(
                {
                    "node": node[left],
                    "neighbour": node[right],
                    "depth": forest.min_depth
                    + _common_prefix_length(branch[left], branch[right]),
                    "crowded": is_crowded[left],
                }
            )
        carryover = [entries[-forest.leaf_size :]]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    matches = (left ^ right).astype(">i8").view(np.uint8).reshape(
        -1, DEEPER_LEVELS
    ) == 0
    return np.logical_and.accumulate(matches, axis=1).sum(axis=1, dtype=np.int32)
