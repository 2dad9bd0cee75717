"""Iterative graph algorithms over edge tables.

Edges have the columns ``graph``, ``source`` and ``target``; ``graph`` lets one run process several
independent graphs. Every algorithm runs to convergence. It checkpoints its latest state to shared
storage and deletes older checkpoints, so executor loss only recomputes the iterations since then.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    least,
    lit,
    struct,
    when,
)

from skylull.functions.shares import share_of_total
from skylull.operators.reshaping import explode_variants, stack
from skylull.sources.scratch import (
    MAX_BROADCAST_ROWS,
    Workspace,
    broadcast_if_few_rows,
    materialize,
)

_NODE = ["graph", "node"]


class MessagePassingGraph:
    """Distinct edges, materialized for algorithms where every node sends messages each iteration.

    Every node also gets a self-loop, flagged ``is_loop``. A node then receives its own state along
    with its neighbours', so each iteration needs only one join and one aggregation.
    """

    def __init__(self, edges: DataFrame, workspace: Workspace) -> None:
        stored_edges, edge_count = workspace.store_measuring(edges, count("*"))
        endpoints = stored_edges.select(
            "graph", explode(array("source", "target")).alias("node")
        )
        self.nodes, self._node_count = workspace.store_measuring(
            endpoints.distinct(), count("*")
        )
        self_loops = self.nodes.selectExpr(
            "graph", "node AS source", "node AS target", "true is_loop"
        )
        self._edges = stack(
            [stored_edges.withColumn("is_loop", lit(False)), self_loops]
        )
        self._edge_count = edge_count + self._node_count

    def gather(self, state: DataFrame, *aggregates: Column) -> DataFrame:
        """Send each node's state along its edges and aggregate the incoming messages per node."""
        senders = state.withColumnRenamed("node", "source")
        edges = self._edges
        if self._edge_count <= MAX_BROADCAST_ROWS:
            edges = broadcast(edges)
        else:
            senders = broadcast_if_few_rows(senders, self._node_count)
        messages = senders.join(edges, ["graph", "source"])
        return messages.groupBy("graph", col("target").alias("node")).agg(*aggregates)


def propagate_minimum(
    edges: DataFrame, seed: Column, offer: Column, best_offer: Column | None = None
) -> DataFrame:
    """Propagate the minimum ``value`` to each node, expanding only changed nodes per iteration.

    ``seed`` is the initial value, if any, of a ``node`` with outgoing edges. ``offer`` is the
    candidate value for an edge's target, computed from the edge's columns and the source's
    ``value``, or null if the edge cannot be traversed. ``best_offer`` is an optional lower bound on
    that candidate: an edge is pruned once its target's value is at or below the bound.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.store(edges)
        nodes = edges.select("graph", col("source").alias("node")).distinct()
        seeds = nodes.withColumns({"value": seed, "changed": lit(True)}).dropna(
            subset="value"
        )
        metrics = count("*"), count_if("changed")
        state, reached_count, changed_count = workspace.store_measuring(seeds, *metrics)
        while changed_count:
            frontier = state.where("changed").selectExpr(
                "graph", "node AS source", "value"
            )
            candidates = (
                edges.join(
                    broadcast_if_few_rows(frontier, changed_count), ["graph", "source"]
                )
                .select("graph", col("target").alias("node"), offer.alias("offered"))
                .dropna(subset="offered")
            )
            min_value = least(F.min("value"), F.min("offered"))
            next_state = (
                stack([state, candidates])
                .groupBy(*_NODE)
                .agg(
                    min_value.alias("value"),
                    (~min_value.eqNullSafe(F.min("value"))).alias("changed"),
                )
            )
            stale_checkpoints = [state]
            state, reached_count, changed_count = workspace.store_measuring(
                next_state, *metrics
            )
            if changed_count and best_offer is not None:
                targets = broadcast_if_few_rows(
                    state.withColumnRenamed("node", "target"), reached_count
                )
                active_edges = edges.join(targets, ["graph", "target"], "left").where(
                    isnull("value") | (best_offer < col("value"))
                )
                stale_checkpoints.append(edges)
                edges = workspace.store(active_edges.select(*edges.columns))
            workspace.discard(*stale_checkpoints)
        return materialize(state.drop("changed"))


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    source, target = col("source"), col("target")
    endpoints = explode_variants(
        {"source": source, "target": target}, {"source": target, "target": source}
    )
    return edges.select(*edges.drop("source", "target").columns, endpoints)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``graph, node, component``, labelling each component with its smallest node.

    Edges must be present in both directions.
    """
    labels = propagate_minimum(edges.distinct(), col("node"), col("value"))
    return labels.withColumnRenamed("value", "component")


def shortest_paths(edges: DataFrame, start: str) -> DataFrame:
    """Return the minimum ``cost`` from ``start`` to each node, breaking ties by fewest ``legs``."""
    zero_distance = struct(lit(0).cast("long").alias("cost"), lit(0).alias("legs"))
    candidate_distance = struct(
        (col("value.cost") + col("cost")).alias("cost"),
        (col("value.legs") + 1).alias("legs"),
    )
    paths = propagate_minimum(
        edges, when(col("node") == start, zero_distance), candidate_distance
    )
    return paths.select(*_NODE, "value.*")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8, stride: int = 12
) -> DataFrame:
    """Return ``graph, node, score``: PageRank using edge ``weight``, summing to 1 per graph.

    The rank of dangling nodes is dropped instead of redistributed uniformly, which avoids a global
    sum per iteration. This scales a graph's scores equally, and the final normalization undoes it.

    Reduced rank extrapolation (Sidi, 2008) is applied every ``stride`` power iterations. Flight
    networks have loosely connected clusters, where plain power iteration would need four times as
    many passes.
    """
    teleport_prob = f"{1 - damping}D"
    # Each node retains its score from every iteration of a stride, as score_0 to score_<stride>.
    retained_scores = [
        expr(f"max(if(is_loop, score_{n}, NULL)) AS score_{n}") for n in range(stride)
    ]
    score_updates = [
        expr(
            f"{teleport_prob} + {damping}D * coalesce(sum(score_{n} * weight), 0) AS score_{n + 1}"
        )
        for n in range(stride)
    ]
    deltas = [f"(score_{n + 1} - score_{n})" for n in range(stride)]
    scale = f"greatest(score_{stride}, {teleport_prob})"
    inner_products = [
        f"sum({deltas[i]} * {deltas[j]} / {scale})"
        for i, j in _upper_triangle_indices(stride)
    ]

    with Workspace(edges.sparkSession) as workspace:
        graph = MessagePassingGraph(
            edges.withColumn("weight", share_of_total("weight", "graph", "source")),
            workspace,
        )
        scores = checkpoint = graph.nodes.withColumn("score_0", lit(1.0))
        residual = np.inf
        while residual > tolerance:
            for step in range(stride):
                scores = graph.gather(
                    scores, *retained_scores[: step + 1], score_updates[step]
                )
            previous_checkpoint = checkpoint
            checkpoint, gram = workspace.store_measuring(
                scores, expr(f"array({', '.join(inner_products)})")
            )
            workspace.discard(previous_checkpoint)
            weights, residual = _solve_min_residual_weights(gram, stride)
            weighted_sum = " + ".join(
                f"{weight}D * score_{n}" for n, weight in enumerate(weights, 1)
            )
            scores = checkpoint.selectExpr(*_NODE, f"{weighted_sum} AS score_0")
        totals = scores.groupBy("graph").agg(F.sum("score_0").alias("total"))
        return materialize(
            scores.join(totals, "graph").selectExpr(*_NODE, "score_0 / total score")
        )


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i, size)]


def _solve_min_residual_weights(
    inner_products: list[float | None], size: int
) -> tuple[np.ndarray, float]:
    """Return the weights (summing to 1) that minimize the residual, and the residual norm."""
    gram = np.zeros((size, size))
    for (i, j), product in zip(_upper_triangle_indices(size), inner_products):
        gram[i, j] = gram[j, i] = product or 0.0
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return np.eye(size)[-1], 0.0
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms))
    # Smaller eigenvalues are floating-point noise. Clamping can only overestimate the residual.
    inverse = (eigenvectors / np.maximum(eigenvalues, 1e-13)) @ eigenvectors.T
    weights = inverse @ (1 / norms) / norms
    return weights / weights.sum(), float(weights.sum() ** -0.5)


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Resolve chains of ``node`` to ``parent`` links, adding ``root`` and ``depth``.

    Pointer jumping doubles the distance covered per iteration, so a chain of n links takes about
    log2(n) iterations. Unresolved links all point to different nodes, so the join has no hot key.
    Resolved links are not rewritten.
    """
    initial_state = links.withColumnRenamed("parent", "root").withColumns(
        {"depth": lit(1), "is_open": lit(True)}
    )
    with Workspace(links.sparkSession) as workspace:
        state, unresolved_count = workspace.store_measuring(initial_state, count("*"))
        resolved_dfs = []
        while unresolved_count:
            next_hops = stack([state, *resolved_dfs]).select(
                col("node").alias("root"),
                struct("root", "depth", "is_open").alias("onward"),
            )
            joined_df = state.where("is_open").join(next_hops, "root", "left")
            next_state = joined_df.withColumns(
                {
                    "root": coalesce("onward.root", "root"),
                    "depth": col("depth") + coalesce("onward.depth", lit(0)),
                    "is_open": col("onward.is_open").eqNullSafe(True),
                }
            )
            resolved_dfs.append(state.where("NOT is_open"))
            state, unresolved_count = workspace.store_measuring(
                next_state.drop("onward"), count_if("is_open")
            )
        return materialize(stack([state, *resolved_dfs]).drop("is_open"))
