"""Near-duplicate detection: generate candidates with an LSH forest and verify them exactly.

Each document is represented by its set of word shingles, after ASCII lowercasing. Two documents
share an edge if their Jaccard similarity meets the threshold, and each connected component is a
group of near-duplicates.

1. Documents with identical sets are collapsed into one *node*, so they need no comparisons.
2. The forest generates candidate pairs, which become edges only if verified on the full sets.
3. Candidates from crowded regions are incomplete. An exact prefix filter over the crowded nodes
   finds the remaining edges between components, without enumerating pairs within a component.

A text shorter than the shingle size yields one shingle. A null or wordless text has an empty set
and forms its own component. Rows that share a ``doc_id`` are each assigned by their own text, and
a component's id is null only if all of its ids are null. Empty input gives an empty result.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from skylull.llm.components import find_component_roots
from skylull.llm.lsh_forest import LSHForest, CandidatePairs, find_candidate_pairs
from skylull.llm.ragged import Ragged
from skylull.llm.texts import (
    select_ids_and_texts,
    build_shingle_sets,
    split_words,
    slice_text_batches,
    sanitized_text,
)
from skylull.sources.scratch import (
    Workspace,
    broadcast_if_few_rows,
    materialize,
    materialize_with_metrics,
)

_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, size long, digest binary, "
    "regions array<long>, branches array<long>"
)
_SET_SCHEMA = "node long, crowded boolean, shingles array<long>"


@dataclass(frozen=True)
class SimilaritySettings:
    """The shingle size in words and the Jaccard similarity threshold in percent."""

    shingle_words: int = 5
    percent: int = 80

    def sets_of(self, texts: pa.Array) -> Ragged:
        return build_shingle_sets(
            split_words(pc.ascii_lower(texts)), self.shingle_words
        )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (100 + self.percent) * overlap.cast("long") >= self.percent * (
            size + other_size
        )


def mark_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return one row per document, with the columns ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` in the component. Rows with that id are ``kept``.
    """
    return _assign_components(documents, similarity, forest).drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return the kept documents with all their columns, deduplicated by ``doc_id`` and text."""
    grouped = _assign_components(documents, similarity, forest).groupBy(
        struct("doc_id", "text_hash").alias("key"), "kept"
    )
    duplicate_keys, num_keys = materialize_with_metrics(
        grouped.count().where(~col("kept") | (col("count") > 1)), count("*")
    )
    join_key = struct(col("doc_id").cast("long").alias("doc_id"), _text_hash()).alias(
        "key"
    )
    keyed = documents.select(join_key, struct("*").alias("document"))
    unique = keyed.join(
        broadcast_if_few_rows(duplicate_keys, num_keys), "key", "left_anti"
    )
    repeated = keyed.join(
        broadcast_if_few_rows(duplicate_keys.where("kept"), num_keys),
        "key",
        "left_semi",
    )
    return unique.union(repeated.dropDuplicates(["key"])).select("document.*")


def _assign_components(
    documents: DataFrame, similarity: SimilaritySettings, forest: LSHForest
) -> DataFrame:
    with Workspace(documents.sparkSession) as workspace:
        sketch = partial(_sketch_batches, similarity, forest)
        sketches = select_ids_and_texts(documents, _text_hash()).mapInArrow(
            sketch, _SKETCH_SCHEMA
        )
        sketched_docs = workspace.store(
            sketches.withColumn("node", monotonically_increasing_id())
        )
        nonempty_docs = sketched_docs.where(col("size") > 0)
        nodes = workspace.store(
            nonempty_docs.groupBy("digest", "size").agg(
                F.min("node").alias("node"),
                F.min("doc_id").alias("first_id"),
                *(first(name).alias(name) for name in ("regions", "branches")),
            )
        )
        candidates = find_candidate_pairs(nodes, forest, workspace)
        sets = _build_candidate_shingle_sets(
            documents, nodes, candidates, similarity, workspace
        )
        node_roots = workspace.store(
            _with_roots(
                nodes.select("node", "digest", "first_id"),
                _find_connected_components(
                    candidates.pairs, sets, similarity, workspace
                ),
            )
        )
        component_ids = workspace.store(
            node_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        assigned_docs = nonempty_docs.join(
            node_roots.join(component_ids, "root").select("digest", "component_id"),
            "digest",
        )
        empty_docs = sketched_docs.where(col("size") == 0).withColumn(
            "component_id", col("doc_id")
        )
        return materialize(
            assigned_docs.unionByName(empty_docs).select(
                "doc_id",
                col("size").alias("n_shingles"),
                "component_id",
                col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
                "text_hash",
            )
        )


def _build_candidate_shingle_sets(
    documents: DataFrame,
    nodes: DataFrame,
    candidates: CandidatePairs,
    similarity: SimilaritySettings,
    workspace: Workspace,
) -> DataFrame:
    """Materialize the shingle sets of candidate nodes. Other nodes' sets are never stored."""
    paired_nodes = candidates.pairs.select(
        explode(array("node", "neighbour")), lit(False)
    )
    node_flags = candidates.crowded_nodes.withColumn("crowded", lit(True)).union(
        paired_nodes
    )
    candidate_nodes, num_nodes = workspace.store_measuring(
        node_flags.groupBy("node")
        .agg(bool_or("crowded").alias("crowded"))
        .join(nodes.select("node", "first_id", "digest"), "node"),
        count("*"),
    )
    join_condition = col("doc_id").eqNullSafe(col("first_id"))
    texts = select_ids_and_texts(documents).join(
        broadcast_if_few_rows(candidate_nodes, num_nodes), join_condition
    )
    sets = texts.mapInArrow(partial(_shingle_batches, similarity), _SET_SCHEMA)
    return workspace.store(sets.dropDuplicates(["node"]))


def _find_connected_components(
    lsh_pairs: DataFrame,
    sets: DataFrame,
    similarity: SimilaritySettings,
    workspace: Workspace,
) -> DataFrame:
    """Find each connected node's root, using the LSH pairs and a prefix filter for missed edges."""
    prefixes = _extract_rare_prefixes(sets.where("crowded"), similarity, workspace)
    other_prefixes = prefixes.toDF(
        "shingle", "neighbour", "other_size", "other_rest", "other_commonness"
    )
    may_match = similarity.is_reached(
        least("rest", "other_rest"), col("size"), col("other_size")
    )

    # Variants are most similar to their original, so trying it first (the hub) connects most.
    hub_key = struct("other_commonness", "neighbour", "other_size", "other_rest")
    hubs = (
        other_prefixes.groupBy("shingle")
        .agg(F.max(hub_key).alias("hub"))
        .select("shingle", "hub.*")
    )
    hubs = workspace.store(hubs)
    hub_pairs = prefixes.join(hubs, "shingle").where(may_match).groupBy("node")
    hub_pairs = hub_pairs.agg(F.max(hub_key)["neighbour"])
    roots = find_component_roots(
        workspace.store(
            _verify_candidate_pairs(lsh_pairs.union(hub_pairs), sets, similarity)
        ),
        workspace,
    )

    # If two nodes in different components share a shingle, at least one is outside the component
    # of that shingle's hub.
    prefix_roots = workspace.store(_with_roots(prefixes.drop("commonness"), roots))
    hub_roots = _with_roots(
        hubs.select("shingle", col("neighbour").alias("node")), roots
    )
    hub_roots = hub_roots.select("shingle", col("root").alias("hub_root"))
    unmerged_prefixes = workspace.store(
        prefix_roots.join(hub_roots, "shingle").where("root != hub_root")
    )
    other_prefix_roots = prefix_roots.toDF(
        "shingle", "neighbour", "other_size", "other_rest", "other_root"
    )
    cross_component_pairs, num_pairs = workspace.store_measuring(
        unmerged_prefixes.join(other_prefix_roots, "shingle")
        .where((col("root") != col("other_root")) & may_match)
        .select("node", "neighbour", "root", "other_root")
        .distinct(),
        count("*"),
    )
    if not num_pairs:
        return roots
    root_edges = workspace.store(
        _verify_candidate_pairs(
            cross_component_pairs, sets, similarity, "root", "other_root"
        )
    )
    merged_roots = find_component_roots(root_edges, workspace)
    remapped_nodes = _with_roots(roots.toDF("member", "node"), merged_roots).select(
        "member", "root"
    )
    return merged_roots.union(remapped_nodes)


def _extract_rare_prefixes(
    sets: DataFrame, similarity: SimilaritySettings, workspace: Workspace
) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest it shares with a match.

    ``rest`` counts the set's shingles from the current one onwards in rarest-first order, so it is
    an upper bound on the overlap. Boilerplate shared by many documents sorts last and generates no
    candidates on its own.
    """
    size = F.size("shingles").cast("long").alias("size")
    node_shingles = sets.select("node", size, "shingles")
    node_shingles = node_shingles.select(
        "node", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = workspace.store(
        node_shingles.groupBy("shingle").count().where(col("count") > 1)
    )
    node_window = Window.partitionBy("node")
    ranked = node_shingles.join(shared_shingles, "shingle").select(
        "shingle",
        "node",
        "size",
        row_number()
        .over(node_window.orderBy(desc("count"), desc("shingle")))
        .alias("rest"),
        (F.sum("count").over(node_window) / col("size")).alias("commonness"),
    )
    return workspace.store(
        ranked.where(col("rest") >= similarity.percent * col("size") / 100)
    )


def _verify_candidate_pairs(
    pairs: DataFrame,
    sets: DataFrame,
    similarity: SimilaritySettings,
    src_col: str = "node",
    dst_col: str = "neighbour",
) -> DataFrame:
    """Return edges between ``src_col`` and ``dst_col`` for pairs meeting the Jaccard threshold."""
    distinct_pairs = (
        pairs.where(col("node") != col("neighbour"))
        .select(
            least("node", "neighbour").alias("node"),
            greatest("node", "neighbour").alias("neighbour"),
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    node_sets = sets.select("node", "shingles")
    paired_sets = distinct_pairs.join(node_sets, "node").join(
        node_sets.toDF("neighbour", "others"), "neighbour"
    )
    sizes = [F.size(name).cast("long") for name in ("shingles", "others")]
    overlap = F.size(array_intersect("shingles", "others"))
    passes_size_filter = similarity.is_reached(least(*sizes), *sizes)
    is_match = passes_size_filter & similarity.is_reached(overlap, *sizes)
    return paired_sets.where(is_match).select("high", "low")


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    root = coalesce("root", "node").alias("root")
    return df.join(roots, "node", "left").select(*df.columns, root)


def _text_hash() -> Column:
    return xxhash64(sanitized_text()).alias("text_hash")


def _hash_sets(sets: Ragged) -> pa.BinaryArray:
    return pa.array([xxh3_128_digest(shingles) for shingles in sets], pa.binary())


def _sketch_batches(
    similarity: SimilaritySettings, forest: LSHForest, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sets = similarity.sets_of(batch["text"])
        regions, branches = forest.paths(sets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "size": sets.lengths,
                "digest": _hash_sets(sets),
                "regions": regions,
                "branches": branches,
            }
        )


def _shingle_batches(
    similarity: SimilaritySettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate nodes' shingle sets, using the digest to disambiguate duplicate ids."""
    for batch in slice_text_batches(batches):
        sets = similarity.sets_of(batch["text"])
        shingles = sets.with_values(sets.values.view(np.int64)).to_lists()
        node_sets = batch.select(["node", "crowded"]).append_column(
            "shingles", shingles
        )
        yield node_sets.filter(pc.equal(batch["digest"], _hash_sets(sets)))
