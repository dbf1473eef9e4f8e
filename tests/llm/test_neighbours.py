import math

import numpy as np
import pytest

from grainsight.llm import vp_tree
from grainsight.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    compute_recall,
)
from grainsight.sources.tables import write_table
from tests.builders import create_df
from tests.llm.corpus import documents
from tests.support import assert_rows_equal

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTOR_ROWS = [
    (900, None),
    (901, []),
    (902, [0.0] * 3),
    (903, [1.0, None, 1.0]),
    (904, [1.0, math.nan, 1.0]),
]
INVALID_VECTOR_ROWS += [(905, [1.0, -math.inf, 1.0]), (None, [9.0, 9.0, 9.0])]


def brute_force_knn(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    result = []
    for query_id, query in queries:
        candidates = (
            (i, vector)
            for i, vector in rows
            if i != query_id and len(vector) == len(query)
        )
        ranked = sorted(
            (-float(np.cumsum(np.multiply(query, vector))[-1]), i)
            for i, vector in candidates
        )
        result += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        ]
    return result


def vectors(count: int, dimensions: int) -> list[tuple]:
    rng = np.random.default_rng(1)
    return list(
        enumerate(
            (
                rng.normal(size=(count, dimensions)) * rng.uniform(0.5, 2, (count, 1))
            ).tolist()
        )
    )


def test_unrelaxed_search_is_exact_with_ties_invalid_vectors_and_multiple_shards(
    spark, out
):
    rows = vectors(400, 3)
    rows += [(i, [2.5, 2.1, 1.7]) for i in range(400, 600)] + [
        rows[0],
        (700, [1.0, 2.0]),
        (710, [-1.0, -1.0]),
    ]
    embeddings = documents(spark, rows + INVALID_VECTOR_ROWS, EMBEDDINGS_SCHEMA)
    index = write_table(
        build_index(embeddings, shard_values=64 * 150, leaf_size=8), out
    )
    assert index.count() == 6 and index.selectExpr("sum(size(ids))").first()[0] == len(
        rows
    )
    neighbours = find_nearest_neighbours(
        index,
        embeddings.filter("vec_id % 5 = 0"),
        7,
        relaxation=1,
        block_values=64 * 50,
    )
    assert_rows_equal(
        neighbours, brute_force_knn([row for row in rows if row[0] % 5 == 0], rows, 7)
    )


@pytest.mark.parametrize("dimensions", [4, 64])
def test_default_relaxation_has_high_recall(spark, dimensions):
    rows = vectors(3000, dimensions)
    embeddings = create_df(spark, EMBEDDINGS_SCHEMA, rows)
    neighbours = find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), 20
    )
    ground_truth = create_df(
        spark,
        "query_id bigint, rank int, vec_id bigint, score double",
        brute_force_knn(rows[::50], rows, 20),
    )
    assert compute_recall(neighbours, ground_truth) >= 0.9
    assert compute_recall(neighbours.filter("rank <= 10"), neighbours) == 0.5


def test_recall_is_robust_to_high_norm_outlier_in_shard(spark):
    points = np.random.default_rng(3).normal(size=(3000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[1] *= 10
    rows = list(enumerate(points.tolist()))
    embeddings = create_df(spark, EMBEDDINGS_SCHEMA, rows)
    neighbours = find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 100 = 0"), 20
    )
    ground_truth = create_df(
        spark,
        "query_id bigint, rank int, vec_id bigint, score double",
        brute_force_knn(rows[::100], rows, 20),
    )
    assert compute_recall(neighbours, ground_truth) >= 0.9


@pytest.mark.parametrize("dimensions", [4, 64])
@pytest.mark.parametrize(
    ("long_rows", "length", "lean"),
    [(1, 10, 0), (10, 30, 0), (1, 1e12, 0), (2400, 10, 7)],
)
def test_vp_tree_recall_is_robust_to_skewed_norms(dimensions, long_rows, length, lean):
    points = np.random.default_rng(4).normal(size=(4000, dimensions))
    points[-long_rows:, 0] += lean
    ids, points = np.arange(4000), points / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    points[-long_rows:] *= length
    dot_products = points[:100] @ points.T
    np.fill_diagonal(dot_products, -np.inf)
    expected_ids = np.argsort(-dot_products)[:, :20]
    tree = vp_tree.build_tree(ids, points, leaf_size=64)
    exact, relaxed = (
        vp_tree.search(tree, ids[:100], points[:100], 20, relaxation)
        for relaxation in (1, 1.25)
    )
    assert (exact.ids == expected_ids).all()
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(expected_ids, relaxed.ids)
            ]
        )
        >= 0.9
    )


def test_higher_relaxation_reduces_comparisons():
    points = np.random.default_rng(2).normal(size=(4000, 4))
    ids, points = np.arange(4000), points / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    tree = vp_tree.build_tree(ids, points, leaf_size=16)
    exact, relaxed = (
        vp_tree.search(tree, ids[:100], points[:100], 5, relaxation)
        for relaxation in (1, 3)
    )
    assert (exact.ids == np.argsort(-points[:100] @ points.T)[:, 1:6]).all()
    assert relaxed.compared.mean() < exact.compared.mean() < 4000 / 5


def test_handles_empty_index_and_empty_queries(spark):
    embeddings = create_df(spark, EMBEDDINGS_SCHEMA, vectors(5, 2))
    assert find_nearest_neighbours(
        build_index(embeddings.limit(0)), embeddings, 3
    ).isEmpty()
    assert find_nearest_neighbours(
        build_index(embeddings), embeddings.limit(0), 3
    ).isEmpty()
