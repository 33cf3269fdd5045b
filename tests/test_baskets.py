"""Tests comparing product pairs, families and centrality with brute-force results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from tests.corner_shop import CREATED_AT, make_sale
from tests.support import assert_same_rows, make_source_df, to_tuples
from tillhouse.operators.baskets import Checkouts
from tillhouse.operators.frames import create_local_df
from tillhouse.operators.graph import connected_components
from tillhouse.operators.product_network import product_centrality, product_families
from tillhouse.sources.schemas import SALES


def make_checkouts(spark, baskets, bulk_threshold=4) -> Checkouts:
    rows = [
        make_sale(0, CREATED_AT, customer_id, item)
        for customer_id, items in enumerate(baskets)
        for item in items
    ]
    null_key_rows = [
        make_sale(0, None, 0, 1),
        make_sale(0, CREATED_AT, None, 1),
        make_sale(0, CREATED_AT, 0, None),
    ]
    return Checkouts.from_sales(
        make_source_df(spark, SALES, rows + null_key_rows), bulk_threshold
    )


def generate_random_baskets() -> list[list[int]]:
    rng = random.Random(1)
    return [
        rng.choices(range(40), k=size)
        for size in [1, 2, 3, 4] * 15 + [6, 9, 9, 15, 30, 80]
    ]


def count_product_pairs(baskets) -> Counter:
    return Counter(
        pair for items in baskets for pair in combinations(sorted(set(items)), 2)
    )


@pytest.mark.parametrize("min_together", [1, 2, 4])
def test_pair_counts_are_exact_for_mixed_checkout_sizes(spark, min_together):
    baskets = [*generate_random_baskets(), range(20, 170)]
    expected = [
        (*pair, n)
        for pair, n in count_product_pairs(baskets).items()
        if n >= min_together
    ]
    assert_same_rows(make_checkouts(spark, baskets).pairs(min_together), expected)


def test_pair_counting_avoids_pair_explosion_on_bulk_checkouts(spark):
    bulk_basket = range(40_000)
    checkouts = make_checkouts(spark, [bulk_basket, bulk_basket, [5, 6], [7, 50_000]])
    assert to_tuples(checkouts.pairs(3)) == [(5, 6, 3)]


def test_families_and_neighbours_avoid_pair_explosion_on_bulk_checkouts(spark):
    bulk_basket = range(40_000)
    # Product 0 is frequent enough that three co-occurrences are under 2% of its checkouts.
    checkouts = make_checkouts(
        spark, [bulk_basket] * 3 + [[7, 50_000]] * 3 + [[5, 6]] + [[0]] * 148
    )
    families_df = (
        product_families(checkouts).groupBy("family_id", "family_size").count()
    )
    assert_same_rows(families_df, [(0, 1, 1), (1, 40_000, 40_000)])
    neighbours_df = product_centrality(checkouts).groupBy("neighbours").count()
    assert_same_rows(neighbours_df, [(1, 1), (39_999, 39_999), (40_000, 1)])


@pytest.mark.parametrize(("min_together", "percent"), [(1, 34), (2, 45)])
def test_families_are_exact_for_mixed_checkout_sizes(spark, min_together, percent):
    baskets = [
        *generate_random_baskets(),
        range(20, 70),
        range(35, 60),
        range(55, 90),
        [60, 61],
        [88],
    ]
    basket_counts = Counter(product for items in baskets for product in set(items))
    families = {product: {product} for product in basket_counts}
    for (a, b), n in count_product_pairs(baskets).items():
        if n >= min_together and 100 * n >= percent * (
            basket_counts[a] + basket_counts[b] - n
        ):
            families |= dict.fromkeys(merged := families[a] | families[b], merged)
    actual_df = product_families(make_checkouts(spark, baskets), min_together, percent)
    assert_same_rows(
        actual_df,
        [
            (product, min(members), len(members))
            for product, members in families.items()
        ],
    )


def test_connected_components_handle_long_chains(spark):
    chain = random.Random(2).sample(range(100, 400), 300)
    star = [(9, leaf) for leaf in range(1, 9)]
    edges = [*zip(chain, chain[1:]), *star, *star, (50, 50), (60, None)]
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long")
    )
    assert_same_rows(
        components_df, [*((n, 100) for n in chain), *((n, 1) for n in range(1, 10))]
    )


def test_centrality_is_within_one_percent_of_exact_pagerank(either_size):
    # A star and an isolated pair are the slowest topologies to converge.
    baskets = [
        *generate_random_baskets(),
        *([100, leaf] for leaf in range(101, 300)),
        [500, 501],
        [600],
    ]
    pair_counts = count_product_pairs(baskets)
    products = sorted({product for pair in pair_counts for product in pair})
    weights = np.array(
        [[pair_counts[min(a, b), max(a, b)] for b in products] for a in products]
    )
    weighted_degree = weights.sum(axis=0)
    coefficients = np.eye(len(products)) - 0.85 * weights / weighted_degree
    scores = np.linalg.solve(coefficients, np.full(len(products), 0.15))

    approx_scores = [approx(score, rel=0.01) for score in scores]
    expected = list(
        zip(products, (weights > 0).sum(axis=0), weighted_degree, approx_scores)
    )
    assert (
        sorted(to_tuples(product_centrality(make_checkouts(either_size, baskets))))
        == expected
    )


def test_centrality_is_empty_without_co_purchases(spark):
    assert product_centrality(make_checkouts(spark, [[1], [2] * 9])).isEmpty()
