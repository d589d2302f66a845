"""Tests comparing collision-counting nearest-neighbour search with brute-force scoring."""

import math

import numpy as np
import pytest

from shiftloom.llm import queries
from shiftloom.llm.nearest import (
    CollisionIndex,
    CollisionSearchConfig,
    find_nearest_neighbours,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(neighbours_df, rows):
    """Validate scores and ranks, then return recall@20 against the exact nearest neighbours."""
    ids, matrix = map(np.array, zip(*rows))
    hits = []
    for query_id, results in (
        neighbours_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        scores = dict(zip(ids, (matrix * matrix[ids == query_id]).sum(axis=1)))
        del scores[query_id]
        ranked_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        assert results["rank"].tolist() == list(range(1, 21))
        assert results.vec_id.tolist() == sorted(results.vec_id, key=ranked_ids.index)
        assert results.score.tolist() == pytest.approx(
            [scores[n] for n in results.vec_id], 1e-12
        )
        hits += results.vec_id.isin(ranked_ids[:20]).tolist()
    assert len(hits) == 20 * sum(ids % 20 == 0)
    return np.mean(hits)


def test_recall_on_sample_data(spark, sample_dir):
    vectors_df = queries.read_table(spark, sample_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    assert (
        compute_recall(
            queries.embedding_neighbours(spark, sample_dir), vectors_df.collect()
        )
        >= 0.95
    )


def test_recall_across_shards_with_skewed_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((3000, 24)) * rng.lognormal(0, 0.7, (3000, 1))
    matrix[::3] = 3 * matrix[0]
    rows = list(enumerate(matrix.astype(np.float32).tolist()))
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    config = CollisionSearchConfig(shard_rows=1000)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), config
    )
    assert compute_recall(neighbours_df, rows) >= 0.95


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [-1.0, 0.0]),
        (2, [2.0, 5.0]),
        (1, [2.0, 0.0]),
        (1, [2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "'extra' AS shard", "0 AS score"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 1, 2),
        (0, 2, 2, 2),
        (0, 3, 3, -1),
    ]
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).count() == 0
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0)).count() == 0


def test_verifies_few_candidates_for_well_separated_clusters():
    rng = np.random.default_rng(1)
    matrix = np.repeat(rng.standard_normal((100, 32)), 50, 0) + rng.normal(
        0, 0.2, (5000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    candidates, _ = CollisionIndex(
        np.arange(5000), matrix, CollisionSearchConfig()
    ).verified(0, matrix[0])
    assert 20 <= len(candidates) < 100
