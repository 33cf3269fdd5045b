"""Tests that ML models beat baselines on held-out data, avoid leakage and handle edge cases."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.corner_shop import CREATED_AT
from tests.made_up_shop import generate_synthetic_tables
from tests.support import assert_same_rows, make_source_df, run_sql, to_tuples, values
from tillhouse.errors import JobError
from tillhouse.learning.categories import predict_categories
from tillhouse.learning.customers import churn_risk
from tillhouse.learning.forecasts import product_demand_forecast, revenue_forecast
from tillhouse.learning.prices import estimate_competitor_price_levels
from tillhouse.learning.recommendations import PRIOR_PURCHASES
from tillhouse.plans import predictions
from tillhouse.plans import predictions_sql as sql
from tillhouse.plans.defaults import LAST_FOUR_WEEKS, LAST_HALF_YEAR, LAST_QUARTER
from tillhouse.plans.models import Models
from tillhouse.sources.schemas import COMPETITOR_PRICES

# Per model: reference SQL for the non-prediction columns, and a predicate for the prediction (last column).
MODEL_RESULTS = {
    predictions.revenue_forecast: (sql.FORECAST_DAYS, "BETWEEN 0 AND 1e300"),
    predictions.product_demand_forecast: (sql.FORECAST_PRODUCTS, "BETWEEN 0 AND 1e300"),
    predictions.customer_churn_risk: (sql.CHURN_OUTCOMES, "BETWEEN 0 AND 1"),
    predictions.customer_clusters: (sql.BUYER_MEASURES, "BETWEEN 0 AND 4"),
    predictions.product_recommendations: (sql.RECOMMENDATION_LINES, "IS NOT NULL"),
    predictions.product_category_prediction: (
        sql.PRODUCTS_TO_CATEGORIZE,
        "IS NOT NULL",
    ),
    predictions.competitor_price_levels: (
        sql.COMPETITOR_COVERAGE,
        "BETWEEN 1 AND 10000",
    ),
}


def purchases(lake: str, operator: str) -> dict[int, set[int]]:
    """Return each customer's products bought before (``<``) or since (``>=``) ``LAST_QUARTER``."""
    purchases_sql = f"""
        SELECT customer_id, list(product_id) FROM shop_sales
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND sold_at {operator} '{LAST_QUARTER}'
        GROUP BY ALL"""
    return {
        customer: set(products)
        for customer, products in to_tuples(run_sql(lake, purchases_sql))
    }


def collect_recommendations(spark, lake: str) -> dict[int, list[int]]:
    recommendations = defaultdict(list)
    for customer, line_no, product in sorted(
        to_tuples(predictions.product_recommendations(spark, lake))
    ):
        recommendations[customer].append(product)
        assert line_no == len(recommendations[customer])
    return recommendations


@pytest.mark.parametrize(
    "job", [predictions.revenue_forecast, predictions.product_demand_forecast]
)
def test_forecast_beats_naive_baseline(spark, medium_lake, job):
    rows = [row[1:] for row in to_tuples(job(spark, medium_lake))]
    actual, baseline, forecast = np.array(rows, dtype=float).T
    assert abs(forecast - actual).sum() < 0.9 * abs(baseline - actual).sum()


def test_churn_risk_beats_recency_and_constant_baselines(spark, medium_lake):
    churn_pdf = (
        predictions.customer_churn_risk(spark, medium_lake).toArrow().to_pandas()
    )
    mean_ranks = (
        churn_pdf[["churn_risk", "days_silent"]].rank()[churn_pdf.churned].mean()
    )
    assert mean_ranks.churn_risk > mean_ranks.days_silent
    assert (
        (churn_pdf.churn_risk - churn_pdf.churned) ** 2
    ).mean() < 0.75 * churn_pdf.churned.var()


def test_clusters_converge_with_low_within_cluster_variance(spark, medium_lake):
    customers = np.array(
        to_tuples(predictions.customer_clusters(spark, medium_lake)), dtype=float
    )
    log_features = np.log(customers[:, 1:4])
    labels = customers[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    nearest_cluster = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2


def test_category_prediction_meets_accuracy_threshold(spark, medium_lake):
    rows = to_tuples(predictions.product_category_prediction(spark, medium_lake))
    assert (
        np.mean([actual == predicted for _, actual, predicted in rows if actual])
        >= 0.75
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium_lake):
    history = purchases(medium_lake, "<")
    holdout = purchases(medium_lake, ">=")
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    best_sellers = {
        customer: [p for p in popular if p not in history[customer]][:10]
        for customer in history
    }

    def count_hits(recommendations) -> int:
        return sum(
            not holdout.get(customer, set()).isdisjoint(recommendations[customer])
            for customer in history
        )

    assert count_hits(collect_recommendations(spark, medium_lake)) > 1.2 * count_hits(
        best_sellers
    )


def test_recommendations_match_brute_force_scoring(large, odd_lake):
    history = purchases(odd_lake, "<")
    recommendations = collect_recommendations(large, odd_lake)
    categories_sql = "SELECT product_id, min(category) FROM shop_products WHERE category NOTNULL GROUP BY 1"
    categories = dict(to_tuples(run_sql(odd_lake, categories_sql)))
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    category_totals = Counter(
        categories.get(product) for product in buyer_counts.elements()
    )
    assert recommendations.keys() <= history.keys()
    for customer, products in history.items():
        affinity = Counter(
            categories[product] for product in products if product in categories
        )
        scores = {
            product: count * affinity[category] / category_totals[category]
            + count * PRIOR_PURCHASES / buyer_counts.total()
            for product, count in buyer_counts.items()
            for category in [categories.get(product)]
            if product not in products
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [scores.pop(product) for product in recommendations[customer]] == approx(
            top_scores
        )


@pytest.mark.parametrize(
    ("model", "cutoff"),
    [
        (revenue_forecast, LAST_FOUR_WEEKS),
        (product_demand_forecast, LAST_FOUR_WEEKS),
        (churn_risk, LAST_QUARTER),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(spark, small_lake, model, cutoff):
    sales_df = Models(spark, small_lake).sales
    full_df = model(sales_df, cutoff)
    train_only_df = model(sales_df.where(F.col("sale_date") < cutoff), cutoff)
    key_col, *_, prediction_col = full_df.columns
    assert_same_rows(
        train_only_df.select(key_col, prediction_col),
        full_df.select(key_col, prediction_col),
    )


def test_category_prediction_has_no_label_leakage(spark, small_lake):
    products_df = Models(spark, small_lake).products
    masked_category = F.when(
        F.to_date("created_at") < LAST_HALF_YEAR, F.col("category")
    )
    unmasked_df, masked_df = (
        predict_categories(df, LAST_HALF_YEAR).drop("listed_category")
        for df in (products_df, products_df.withColumn("category", masked_category))
    )
    assert_same_rows(masked_df, unmasked_df)


def generate_competitor_prices(num_competitors: int) -> list[tuple]:
    rng = random.Random(num_competitors)
    return [
        (
            rng.randrange(30),
            f"shop {n % num_competitors}",
            rng.randint(1, 900),
            CREATED_AT,
        )
        for n in range(3000)
    ]


def test_price_levels_raise_on_non_convergence(spark):
    with pytest.raises(JobError, match="did not settle"):
        estimate_competitor_price_levels(
            make_source_df(spark, COMPETITOR_PRICES, generate_competitor_prices(200)),
            max_steps=1,
        )


@pytest.mark.parametrize("competitors", [None, 4, 200])
def test_price_levels_match_least_squares_solution(spark, competitors):
    disconnected_rows = [
        (900, "p", 10, CREATED_AT),
        (900, "p", 10, None),
        (900, "q", 80, None),
        (901, "r", 5, None),
    ]
    market_rows = (
        generate_competitor_prices(competitors)
        if competitors
        else generate_synthetic_tables()[COMPETITOR_PRICES]
    )
    levels_df = estimate_competitor_price_levels(
        make_source_df(spark, COMPETITOR_PRICES, market_rows + disconnected_rows)
    )

    valid_rows = [row[:3] for row in market_rows if None not in row[:3] and row[2] > 0]
    product, competitor, price = map(np.array, zip(*valid_rows))
    names = np.unique(competitor)
    competitor_one_hot = competitor[:, None] == names
    design_matrix = np.hstack(
        [competitor_one_hot, product[:, None] == np.unique(product)]
    )
    coefficients = np.linalg.lstsq(design_matrix.astype(float), np.log(price))[0][
        : len(names)
    ]
    price_indexes = dict(
        zip(
            names,
            100 * np.exp(coefficients - (competitor_one_hot @ coefficients).mean()),
        )
    )
    expected = {**price_indexes, "p": 50, "q": 400, "r": 100}
    assert dict(to_tuples(levels_df.select("competitor", "price_index"))) == approx(
        expected
    )


@pytest.mark.parametrize("lake", ["odd", "corner", "empty"])
@pytest.mark.parametrize("job", MODEL_RESULTS)
def test_model_returns_expected_rows_with_valid_predictions(
    spark, lakes, side_by_side, job, lake
):
    @side_by_side
    def compare(job, lake):
        expected_sql, predicate = MODEL_RESULTS[job]
        result_df = job(spark, lakes[lake])
        *reference_cols, prediction_col = result_df.columns
        validated = result_df.selectExpr(
            *reference_cols, f"{prediction_col} {predicate} AS is_valid"
        ).toArrow()
        assert all(values(validated, "is_valid"))
        assert_same_rows(
            validated.drop_columns("is_valid"), run_sql(lakes[lake], expected_sql)
        )
