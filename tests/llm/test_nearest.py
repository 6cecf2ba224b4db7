"""Tests for the Voronoi-partitioned k-NN join against a brute-force search."""

import math

import numpy as np
import pytest

from tenorbook.llm import nearest
from tenorbook.llm.nearest import quantize, top_inner_products
from tests.comparing import sorted_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors: dict[int, list[int]], every: int, k: int) -> list[tuple]:
    neighbours = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % every == 0):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_k = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, start=1)
        ]
    return neighbours


def make_synthetic_vectors(shape: str) -> dict[int, list[int]]:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1200, 8)) * 100
    if shape == "clusters":
        points = np.eye(8)[rng.integers(8, size=1200)] * 1000 + points / 50
    elif shape == "uneven lengths":
        points *= rng.lognormal(size=(1200, 1))
    elif shape == "ties":
        points = np.where(np.arange(1200)[:, None] % 3, points[:, :2] // 100, 0)
    return dict(enumerate(points.astype(int).tolist(), start=-100))


@pytest.mark.parametrize("shape", ["clusters", "uneven lengths", "ties"])
def test_neighbours_match_brute_force(spark, shape):
    vectors = make_synthetic_vectors(shape)
    df = spark.createDataFrame(vectors.items(), SCHEMA).selectExpr(
        "*", "1 AS tile", "2 AS cell", "3 AS score"
    )
    neighbours = top_inner_products(df.filter("vec_id % 5 = 0"), df, k=5, block_rows=64)
    assert sorted_rows(neighbours) == brute_force_knn(vectors, every=5, k=5)


def test_pruning_limits_replication_of_clustered_data(spark, monkeypatch):
    tiled_dfs = []
    assign_to_tiles = nearest._dealt_to_tiles
    monkeypatch.setattr(
        nearest,
        "_dealt_to_tiles",
        lambda *args: tiled_dfs.extend(assign_to_tiles(*args)) or tiled_dfs,
    )
    df = spark.createDataFrame(make_synthetic_vectors("clusters").items(), SCHEMA)
    top_inner_products(df, df, k=5, block_rows=170)
    assert tiled_dfs[1].count() < 3 * 1200


def test_handles_edge_case_rows(spark):
    valid_vectors = {0: [2**30, 1], 1: [2**31, 3], 2: [2**31, 2], 3: [], 4: [-1, 0, 5]}
    df = spark.createDataFrame(
        [
            *valid_vectors.items(),
            (1, [2**31, 4]),
            (None, [9]),
            (5, None),
            (6, [None, 1]),
        ],
        SCHEMA,
    )
    assert sorted_rows(top_inner_products(df, df, k=9)) == brute_force_knn(
        valid_vectors, every=1, k=9
    )
    assert sorted_rows(top_inner_products(df.limit(1), df.limit(1), k=9)) == []
    assert (
        sorted_rows(top_inner_products(df.limit(0), df, k=9))
        == sorted_rows(top_inner_products(df, df.limit(0), 9))
        == []
    )


def test_quantize_rounds_down_and_drops_null_or_non_finite_vectors(spark):
    embeddings = [[0.5, -0.001], None, [None, 1.0], [math.nan], [-math.inf], [3e38]]
    quantized_df = quantize(
        spark.createDataFrame(
            enumerate(embeddings), "vec_id long, embedding array<float>"
        )
    )
    assert sorted_rows(quantized_df) == [(0, [128, -1]), (5, [2**63 - 1])]
