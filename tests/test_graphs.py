"""Tests for graph algorithms on topologies rare in flight data, using the large-input plans."""

from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, lit, udf, when

from skylull.operators import graphs
from skylull.operators.communities import optimise_modularity
from tests.support import brute_force
from tests.support.comparison import make_df, collect_sorted
from tests.support.session import force_large_input_plans


@pytest.fixture(autouse=True)
def large_plans(spark, monkeypatch):
    yield from force_large_input_plans(spark, monkeypatch)


def make_edges_df(spark, edges, weight_col="weight"):
    schema = f"graph int, source string, target string, {weight_col} bigint"
    return make_df(spark, schema, [(0, *edge) for edge in edges])


def test_pagerank_handles_directed_cycle_and_dangling_node(spark):
    edges = [("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("d", "a", 3), ("d", "e", 1)]
    ranks_df = graphs.pagerank(make_edges_df(spark, edges), stride=7)
    scores = {node: score for _, node, score in collect_sorted(ranks_df)}
    assert scores == pytest.approx(brute_force.pagerank(edges), rel=1e-7)


def test_component_label_propagates_along_entire_chain(spark):
    edges = [(*pair, 1) for pair in pairwise("gfedcba")] + [("x", "y", 1)]
    labels_df = graphs.connected_components(
        graphs.add_reverse_edges(make_edges_df(spark, edges))
    )
    assert {
        node: label for _, node, label in collect_sorted(labels_df)
    } == brute_force.components(edges)


def test_shortest_paths_prefer_lowest_cost_then_fewest_hops(spark):
    edges = [(*pair, 1) for pair in pairwise("abcdef")]
    edges += [("a", "c", 2), ("a", "f", 6), ("z", "a", 1)]
    paths = collect_sorted(
        graphs.shortest_paths(make_edges_df(spark, edges, "cost"), "a")
    )
    assert {row[1]: row[2:] for row in paths} == brute_force.shortest_paths(edges, "a")


def test_propagation_relaxes_only_improving_edges_from_updated_nodes(spark):
    relaxation_count = spark.sparkContext.accumulator(0)

    def count_relaxation(cost):
        relaxation_count.add(1)
        return cost

    chain = [(*pair, 1) for pair in pairwise("abcde")]
    edges_df = make_edges_df(spark, [*chain, ("d", "b", 1), ("e", "c", 2)], "cost")
    message = udf(count_relaxation, "long").asNondeterministic()("cost")
    initial_value = when(col("node") == "a", lit(0).cast("long"))
    reached_df = graphs.propagate_minimum(
        edges_df, initial_value, message, best_offer=col("cost")
    )
    assert [row[1] for row in collect_sorted(reached_df)] == list("abcde")
    assert relaxation_count.value == len(chain)


def test_finds_root_of_every_node_in_long_chain(spark):
    parents_df = make_df(
        spark, "node bigint, parent bigint", [(n, n - 1) for n in (*range(1, 38), 100)]
    )
    expected = [(n, 0, n) for n in range(1, 38)] + [(100, 99, 1)]
    assert (
        collect_sorted(
            graphs.find_chain_roots(parents_df).select("node", "root", "depth")
        )
        == expected
    )


def test_bridged_cliques_form_separate_communities(spark):
    edges = [
        (*pair, 5) for clique in ("abc", "xyz") for pair in combinations(clique, 2)
    ]
    edges.append(("c", "x", 1))
    initial_labels_df = make_df(
        spark, "node string, community string", list(zip("abcxyz", "ppqqpq"))
    )
    undirected_edges_df = graphs.add_reverse_edges(
        make_edges_df(spark, edges).drop("graph")
    )
    communities = collect_sorted(
        optimise_modularity(undirected_edges_df, initial_labels_df, min_gain=1e-6)
    )
    assert [row[:2] for row in communities] == list(zip("abcxyz", "aaaxxx"))
