import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skylull.llm.components import find_component_roots
from skylull.llm.lsh_forest import LSHForest, find_candidate_pairs
from skylull.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    mark_near_duplicates,
)
from skylull.sources.scratch import Workspace
from tests.llm.brute_force import label_near_duplicates, connected_components
from tests.llm.support import edge_case_rows, make_documents_df, generate_text
from tests.support.session import force_large_input_plans


def mutate_text(text: str, num_changes: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def near_duplicate_rows() -> list[tuple[int, str]]:
    """Return variants of one text, a chain of cumulative edits, and texts sharing a prefix."""
    texts = [
        mutate_text(generate_text(10, 120), seed % 5, seed)
        for seed in range(1, 150)
        if seed % 5
    ]
    chain_text = generate_text(11, 150)
    for seed in range(40):
        texts.append(chain_text := mutate_text(chain_text, 3, seed))
    texts += [
        f"{generate_text(12, 60)} {generate_text(100 + seed, 2 + seed % 25)}"
        for seed in range(80)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, 1000))


@pytest.fixture
def plans_for_large_inputs(spark, monkeypatch):
    yield from force_large_input_plans(spark, monkeypatch)


def test_signature_agreement_approximates_jaccard_similarity():
    shingle_sets = SimilaritySettings(1).sets_of(
        pa.array(" ".join(map(str, range(start, start + 900))) for start in (0, 100))
    )
    left, right = LSHForest(trees=400).signatures(shingle_sets).T
    assert (left == right).mean() == pytest.approx(0.8, abs=0.03)
    assert LSHForest().miss_probability(0.8) < 4e-6


def test_dense_cluster_yields_few_candidate_pairs_per_node(spark):
    texts = pa.array(mutate_text(generate_text(1, 300), 1, seed) for seed in range(600))
    regions, branches = LSHForest().paths(SimilaritySettings().sets_of(texts))
    nodes = pa.table({"node": np.arange(600), "regions": regions, "branches": branches})
    with Workspace(spark) as workspace:
        candidates = find_candidate_pairs(
            spark.createDataFrame(nodes), LSHForest(), workspace
        )
        assert candidates.crowded_nodes.count() == 600
        assert 600 <= candidates.pairs.distinct().count() < 600 * 12


def test_connected_components_of_shuffled_chain_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.sample(range(200, 500), 2) for _ in range(170)),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    with Workspace(spark) as workspace:
        roots = dict(find_component_roots(edges_df, workspace).collect())
    assert roots == {
        node: root for node, root in connected_components(edges).items() if node != root
    }


def test_dense_clusters_and_edge_cases_match_brute_force(spark, plans_for_large_inputs):
    threshold_rows = [
        (300, "a b c d e f g h"),
        (301, "A b c d e f g h I"),
        (302, "b c d e f g h x"),
    ]
    short_rows = [(303, "ONE"), (304, "one one"), (305, "É"), (306, "é")]
    rows = [*edge_case_rows(), *threshold_rows, *short_rows, *near_duplicate_rows()]
    marked_df = mark_near_duplicates(
        make_documents_df(spark, rows), forest=LSHForest(deepest_neighbours=0)
    )
    assert Counter(map(tuple, marked_df.collect())) == Counter(
        label_near_duplicates(rows, 5)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [*edge_case_rows(), (50, generate_text(5, 30)), *near_duplicate_rows()]
    documents = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    expected = {
        row for row, label in zip(rows, label_near_duplicates(rows, 5)) if label[3]
    }
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
