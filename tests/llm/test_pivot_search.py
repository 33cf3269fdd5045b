"""Test that pivot search returns exactly the same results as brute-force search."""

import math

import numpy as np
import pytest

from tests.llm import brute_force
from tests.support import assert_same_rows, values
from tillhouse.llm.pivot_search import (
    top_k_with_pruning,
    build_pivot_index,
    quantize,
    search_top_k,
)
from tillhouse.operators.frames import create_local_df


def make_vectors_df(spark, rows, element_type="long"):
    return create_local_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


@pytest.mark.parametrize(("kind", "width"), [("long", 3), ("double", 12)])
def test_blockwise_search_returns_exact_top_k_and_breaks_ties_by_smaller_id(
    spark, kind, width
):
    rng = np.random.default_rng(0)
    points = (
        rng.integers(-2, 3, (150, width))
        if kind == "long"
        else rng.random((150, width))
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 2}
    index = build_pivot_index(
        make_vectors_df(spark, vectors.items(), kind), pivots=6, sample_size=20
    )
    result_df = search_top_k(
        make_vectors_df(spark, queries.items(), kind), index, k=4, block_rows=60
    )
    assert_same_rows(result_df, brute_force.brute_force_top_k(queries, vectors, 4))


def test_skips_invalid_vectors_pads_short_ones_and_keeps_large_scores_exact(spark):
    valid_vectors = {1: [2**30 + 1, 1], 2: [2**30 + 3], 3: [], 4: [-1, 5, 7]}
    invalid_rows = [
        (None, [1, 1]),
        (5, None),
        (6, [1, None]),
        (4, [-9]),
        (1, valid_vectors[1]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_vectors.items(), *invalid_rows]
    ).selectExpr("*", "'x' id", "0 score")
    result_df = search_top_k(vectors_df, build_pivot_index(vectors_df), k=5)
    assert_same_rows(
        result_df, brute_force.brute_force_top_k(valid_vectors, valid_vectors, 5)
    )


def test_overflowing_scores_are_clamped_to_long_range(spark):
    vectors_df = make_vectors_df(spark, [(1, [2**62]), (2, [4]), (3, [-4])])
    result_df = search_top_k(
        vectors_df.filter("vec_id = 1"), build_pivot_index(vectors_df), k=2
    )
    assert_same_rows(result_df, [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))])


def test_empty_index_returns_no_results(spark):
    empty_df = make_vectors_df(spark, [])
    assert search_top_k(
        make_vectors_df(spark, [(1, [1])]), build_pivot_index(empty_df), k=3
    ).isEmpty()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors_df = make_vectors_df(
        spark, [(1, [0.5, -0.001, math.nan, -math.inf, None])], "float"
    )
    quantized_df = vectors_df.select(quantize("embedding", 256).alias("steps"))
    assert values(quantized_df, "steps") == [[128, -1, None, None, None]]


def test_search_stops_early_when_upper_bounds_fall_below_kth_score():
    candidates = np.arange(1000.0)[:, None]
    top_indices, scores, num_scored = top_k_with_pruning(
        np.ones(1), candidates, candidates[:, 0] + 20, k=2
    )
    assert top_indices.tolist() == scores.tolist() == [999, 998]
    assert num_scored < 30
