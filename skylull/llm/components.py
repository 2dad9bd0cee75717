"""Connected components of a graph that may be as large as the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from skylull.sources.scratch import Workspace


def find_component_roots(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Each input edge connects ``high`` to a smaller ``low``. The result has ``node`` and ``root``
    columns and excludes the roots themselves.

    In each iteration, a node takes its smallest neighbour as its parent, relinks to its grandparent
    (pointer jumping), and moves its other edges to its parent. This halves path lengths, so long
    chains converge in few iterations. Parents are computed with partial aggregation before the
    shuffle, and both sides of each join are materialized, so adaptive query execution can split
    partitions skewed by high-degree nodes.
    """
    edges, parents = input_edges, None
    while True:
        previous_dfs = [] if parents is None else [edges, parents]
        min_neighbours = edges.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("root")
        )
        parents = workspace.store(min_neighbours)
        edges, changed = workspace.store_measuring(
            _relabel_edges(edges, parents), bool_or("changed")
        )
        workspace.discard(*previous_dfs)
        if not changed:
            workspace.discard(edges)
            return parents


def _relabel_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    edges_with_parents = edges.join(parents.toDF("high", "high_parent"), "high").join(
        parents.toDF("low", "low_parent"), "low", "left"
    )
    is_parent_edge = col("low") == col("high_parent")
    src = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
    dst = coalesce("low_parent", "low")
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    changed = ~is_parent_edge | col("low_parent").isNotNull()
    return (
        edges_with_parents.where(src != dst)
        .groupBy(*endpoints)
        .agg(bool_or(changed).alias("changed"))
    )
