from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from skylull.llm.multi_index import (
    IndexSettings,
    estimate_rerank_budget,
    build_index,
    iter_cells_by_distance,
    search,
)
from skylull.llm.queries import nearest_embeddings, read_table


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        {name: lit(name) for name in ("vector", "cell", "score", "rank")}
    )


def cosine_similarity(left, right) -> float:
    left = np.array(left, float)
    right = np.array(right, float)
    return (left * right).sum() / np.sqrt((left**2).sum() * (right**2).sum())


def exact_nearest_neighbors(vectors: dict, query_id: int, k: int) -> list[int]:
    candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
    return sorted(
        candidate_ids,
        key=lambda vec_id: (
            -cosine_similarity(vectors[query_id], vectors[vec_id]),
            vec_id,
        ),
    )[:k]


def group_by_query(results) -> dict[int, list[int]]:
    neighbors = defaultdict(list)
    for row in sorted(results):
        neighbors[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbors[row.query_id])
    return neighbors


def test_heap_cell_order_matches_full_sort():
    first_distances, second_distances = np.random.default_rng(0).random((2, 17))
    expected = (
        np.add.outer(first_distances, second_distances).ravel().argsort().tolist()
    )
    assert list(iter_cells_by_distance(first_distances, second_distances)) == expected


def test_recall_and_exact_scores_on_sample_vectors(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = dict(
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    results = nearest_embeddings(spark, data_dir).collect()
    neighbors = group_by_query(results)
    assert set(neighbors) == {vec_id for vec_id in vectors if vec_id % 50 == 0}
    hits = [
        len(set(ids) & set(exact_nearest_neighbors(vectors, query_id, 5)))
        for query_id, ids in neighbors.items()
    ]
    assert sum(hits) >= 0.93 * 5 * len(neighbors)
    for row in results:
        assert row.score == pytest.approx(
            cosine_similarity(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )


def test_clustered_vectors_need_small_rerank_budget_and_oversized_cell_is_split(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16)).repeat(50, axis=0) + rng.normal(
        0, 0.1, (2000, 16)
    )
    clustered_df = make_embeddings_df(spark, list(enumerate(points.tolist())))
    assert estimate_rerank_budget(build_index(clustered_df), 5) < 300

    vectors = dict(enumerate([*points.tolist(), *[[1.0] * 16] * 1000]))
    embeddings = make_embeddings_df(spark, list(vectors.items()))
    index = build_index(
        embeddings, IndexSettings(500, max_shard_rows=200, block_queries=7)
    )
    assert (
        max(row["count"] for row in index.entries.groupBy("shard").count().collect())
        < 280
    )
    neighbors = group_by_query(
        search(index, embeddings.where("vec_id % 100 = 0"), 5, 300).collect()
    )
    assert neighbors == {
        query_id: exact_nearest_neighbors(vectors, query_id, 5)
        for query_id in range(0, 3000, 100)
    }


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        1: [1.0, 0.0, 0.0],
        2: [-2.0, 0.0, 0.0],
        3: [0.0, 5.0, 0.0],
        4: [0.0, 0.0, 1e-30],
    }
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [nan, 1.0, 0.0],
        [1.0, -inf, 0.0],
        [1.0, 1.0],
    ]
    duplicate_rows = [
        (1, valid_vectors[1]),
        (3, [9.0, 9.0, 9.0]),
        (2, None),
        (None, valid_vectors[1]),
    ]
    embeddings = make_embeddings_df(
        spark,
        [*valid_vectors.items(), *enumerate(invalid_vectors, 10), *duplicate_rows],
    )
    index = build_index(embeddings)
    neighbors = group_by_query(
        search(index, embeddings, 5, estimate_rerank_budget(index, 5)).collect()
    )
    assert neighbors == {
        query_id: exact_nearest_neighbors(valid_vectors, query_id, 5)
        for query_id in valid_vectors
    }


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]])
def test_search_without_candidates_returns_empty_result(spark, rows):
    index = build_index(make_embeddings_df(spark, rows))
    queries = make_embeddings_df(spark, [(0, [2.0])])
    assert search(index, queries, 5, estimate_rerank_budget(index, 5)).collect() == []
