"""Tests for projection-based nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, simulate_executor_loss, collect_sorted
from tillcast.llm import queries
from tillcast.llm.kd_tree import KdTree
from tillcast.llm.neighbours import SearchSettings, nearest_neighbours
from tillcast.llm.projected_search import Projection, Shard, chi_square_quantile

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(
    results: list[tuple], vectors: np.ndarray, query_ids, k: int
) -> float:
    """Return recall@k, asserting that each query has ``k`` correctly ordered results with exact scores."""
    hits = 0
    for query_id in query_ids:
        scores = np.einsum("ij,j->i", vectors, vectors[query_id])
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        _, ranks, ids, actual_scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert list(ranks) == list(range(1, k + 1)) and list(ids) == [
            vec_id for vec_id in ranked_ids if vec_id in ids
        ]
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(ranked_ids[:k]))
    return hits / (k * len(query_ids))


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.99, 12, 26.217)],
)
def test_chi_square_quantiles(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


def test_kd_tree_yields_all_points_in_batches_ordered_by_distance():
    points = np.random.default_rng(0).integers(9, size=(3001, 4)) / 1.0
    batches = list(
        KdTree(points, 6).nearest_first(query := np.array([1.2, 5.0, 9.5, 3.3]))
    )
    indices, distances = (
        np.concatenate([batch[i] for batch in batches]) for i in (0, 1)
    )
    assert sorted(indices) == list(range(len(points)))
    assert distances == pytest.approx(((points[indices] - query) ** 2).sum(axis=1))
    bounds = [0, *(upper_bound for *_, upper_bound in batches)]
    assert len(batches) > 3 and bounds == sorted(bounds)
    for lower_bound, (_, batch_distances, upper_bound) in zip(bounds, batches):
        assert (
            (lower_bound - 1e-9 <= batch_distances) & (batch_distances <= upper_bound)
        ).all()


def test_early_stopping_skips_distant_clusters():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(100, 32))[np.arange(10_000) % 100] + rng.normal(
        0, 0.2, (10_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    shard = Shard(
        np.arange(len(vectors)), vectors, Projection.draw(32, 1.0, 12, 0.98, seed=0)
    )
    searches = {
        query: shard.search(vectors[query], query, 10, -math.inf) for query in range(30)
    }
    actual = [
        (query, rank, *hit)
        for query, (*top_k, _) in searches.items()
        for rank, hit in enumerate(zip(*top_k), 1)
    ]
    assert compute_recall(actual, vectors, searches, 10) >= 0.95
    assert max(n_verified for *_, n_verified in searches.values()) < 500


def test_sharded_search_with_unequal_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(1500, 16)) * rng.uniform(0.2, 3, (1500, 1))).astype(
        np.float32
    )
    vectors[::3] = 3 * vectors[0] / np.abs(vectors[0]).mean()
    embeddings = create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    settings = SearchSettings(shard_rows=100, block_rows=16, max_regions=8)
    result_df = nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 25 = 0"), 10, settings
    )
    actual = collect_sorted(result_df)
    assert compute_recall(actual, vectors.astype(float), range(0, 1500, 25), 10) >= 0.95
    assert [row[2] for row in actual if row[0] == 0] == list(range(3, 33, 3))
    simulate_executor_loss(spark)
    assert collect_sorted(result_df) == actual


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (1, [7, 7]),
        (2, [2, 1]),
        (3, [2]),
        (4, [-1, 0, 5]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [1, math.nan]),
        (10, [math.inf, 1]),
        (None, [9, 9]),
    ]
    embeddings = create_df(
        spark, EMBEDDINGS_SCHEMA, valid_rows + invalid_rows
    ).withColumns({"vector": F.lit(0), "score": F.lit("mine")})
    result_df = nearest_neighbours(
        embeddings, embeddings.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert collect_sorted(result_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]

    for subset_df in (embeddings.filter("vec_id = 2"), embeddings.limit(0)):
        empty_df = nearest_neighbours(subset_df, subset_df)
        assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])


def test_recall_on_sample_data(spark, sample_dir):
    vectors = np.array(
        [
            row[1]
            for row in collect_sorted(
                queries.read(spark, sample_dir, "embeddings"), "vec_id", "embedding"
            )
        ]
    )
    actual = collect_sorted(queries.embedding_neighbours(spark, sample_dir))
    assert compute_recall(actual, vectors, range(0, len(vectors), 20), 20) >= 0.95
