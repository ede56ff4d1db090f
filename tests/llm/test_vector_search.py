"""Tests that nearest-neighbour search remains exact when pruning by segment statistics."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from postlens.llm import vector_search
from postlens.llm.tasks import map_cogroups
from postlens.llm.vector_search import (
    quantise,
    compute_segment_statistics,
    find_top_inner_products,
)


def create_vectors_df(spark, rows, scale=1):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    conflicting_columns = {
        name: lit("extra") for name in ("id", "vector", "tile", "rank", "score")
    }
    return df.withColumns(
        {"embedding": quantise(col("embedding"), scale), **conflicting_columns}
    )


@pytest.mark.parametrize("width", [1, 7, 64, 100])
def test_finer_segment_statistics_give_tighter_distance_bounds(width):
    vectors = np.random.default_rng(width).integers(-500, 500, (200, width))
    levels = [*compute_segment_statistics(vectors), vectors]
    distances = [np.linalg.norm(level - level[0], axis=1) for level in levels]
    assert (np.diff(distances, axis=0) > -1e-6).all()


@pytest.mark.parametrize("block_values", [2**21, 500 * 37])
def test_results_match_brute_force_with_many_ties(spark, block_values):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (2_000, 37)) + rng.integers(-4, 5, (2_000, 1))
    matrix[::3] = matrix[0]
    vectors_df = create_vectors_df(
        spark, list(enumerate(matrix.astype(float).tolist()))
    )
    queries_df = vectors_df.filter("vec_id % 2 = 0")
    expected = []
    for query_id in range(0, 2_000, 2):
        scores = matrix @ matrix[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6]
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    actual_df = find_top_inner_products(
        queries_df, vectors_df, k=5, block_values=block_values
    )
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_handles_invalid_short_and_duplicate_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        (0, [1.0, -0.3]),
        (1, [2.0]),
        (1, [2.0]),
        (2, []),
        (3, [0.0, 1.0]),
        (None, [9.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*rows, *enumerate(invalid_vectors, 10)], scale=2
    )
    actual_df = find_top_inner_products(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), vectors_df
    )
    assert sorted(actual_df.collect()) == [
        (0, 1, 1, 8),
        (0, 2, 1, 8),
        (0, 3, 2, 0),
        (0, 4, 3, -2),
    ]
    assert find_top_inner_products(vectors_df.limit(0), vectors_df).isEmpty()
    assert find_top_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()


def test_duplicate_query_returns_each_neighbour_once(spark):
    vectors_df = create_vectors_df(
        spark, [(0, [1.0]), (0, [1.0]), (1, [3.0]), (2, [2.0]), (3, [1.0])]
    )
    actual_df = find_top_inner_products(
        vectors_df.filter("vec_id = 0"), vectors_df, k=2
    )
    assert sorted(actual_df.collect()) == [(0, 1, 1, 3), (0, 2, 2, 2)]


def test_skewed_candidate_id_is_spread_across_blocks(spark, monkeypatch):
    block_sizes = []

    def spy_map_cogroups(queries_df, candidates_df, *args):
        block_sizes.extend(
            size for _, size in candidates_df.groupBy("tile").count().collect()
        )
        return map_cogroups(queries_df, candidates_df, *args)

    monkeypatch.setattr(vector_search, "map_cogroups", spy_map_cogroups)
    ids_df = spark.range(0, 1600, 1, 32).selectExpr(
        "IF(id % 2 = 0, 1598, id) AS vec_id"
    )
    vectors_df = ids_df.selectExpr("vec_id", "array(vec_id) AS embedding")
    actual_df = find_top_inner_products(
        vectors_df.filter("vec_id = 1"), vectors_df, k=3, block_values=100
    )
    assert [row.vec_id for row in sorted(actual_df.collect())] == [1599, 1598, 1598]
    assert sum(block_sizes) == 1600 and max(block_sizes) < 300


def test_rejects_scores_that_overflow_int64(spark):
    vectors_df = create_vectors_df(spark, [(0, [1e10]), (1, [1e10])])
    with pytest.raises(PythonException, match="64 bits"):
        find_top_inner_products(vectors_df, vectors_df).collect()
