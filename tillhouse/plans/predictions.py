"""Model training and scoring jobs. They read stored silver tables if given a warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import categories, customers, forecasts, prices, recommendations
from tillhouse.plans import defaults
from tillhouse.plans.models import Models


def revenue_forecast(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = defaults.LAST_FOUR_WEEKS,
) -> DataFrame:
    """Forecast daily revenue for the four weeks starting at the cutoff, alongside actuals.

    Training uses only dates before the cutoff. With a cutoff in the past, the actual and baseline
    columns can be used to backtest the forecast.
    """
    return forecasts.revenue_forecast(
        Models(spark, lake_dir, warehouse_dir).sales, cutoff
    )


def product_demand_forecast(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = defaults.LAST_FOUR_WEEKS,
) -> DataFrame:
    """Forecast units per product for the four weeks starting at the cutoff, alongside actuals.

    Intended for inventory planning, so product returns are excluded. Only products sold before the
    cutoff get a forecast.
    """
    return forecasts.product_demand_forecast(
        Models(spark, lake_dir, warehouse_dir).sales, cutoff
    )


def customer_churn_risk(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = defaults.LAST_QUARTER,
) -> DataFrame:
    """Predict which customers will make no purchase in the quarter starting at the cutoff.

    Returns one row per customer with a purchase before the cutoff. ``churned`` is the observed
    outcome and is only valid once that quarter has ended.
    """
    return customers.churn_risk(Models(spark, lake_dir, warehouse_dir).sales, cutoff)


def customer_clusters(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = defaults.REPORT_DATE,
) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value (RFM).

    Unlike the fixed revenue thresholds, clusters distinguish lapsed high-value customers from
    active ones. Cluster ids are unordered.
    """
    return customers.cluster_customers(
        Models(spark, lake_dir, warehouse_dir).sales, as_of
    )


def product_recommendations(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = defaults.LAST_QUARTER,
) -> DataFrame:
    """Recommend ten products that each customer had not purchased before the cutoff.

    Popular products from the customer's preferred categories rank highest.
    """
    models = Models(spark, lake_dir, warehouse_dir)
    return recommendations.recommend_products(models.sales, models.products, cutoff)


def product_category_prediction(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = defaults.LAST_HALF_YEAR,
) -> DataFrame:
    """Predict a category for products that lack one or were created on or after the cutoff.

    Category reports miss such products. The prediction uses only the name and brand, so it can
    also be used to validate an existing category.
    """
    return categories.predict_categories(
        Models(spark, lake_dir, warehouse_dir).products, cutoff
    )


def price_elasticity(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the price elasticity of demand for each category.

    An elasticity of -0.5 means a 1% higher price is associated with 0.5% fewer units per sale. It
    is null for categories in which no product was sold at more than one price.
    """
    models = Models(spark, lake_dir, warehouse_dir)
    return prices.estimate_price_elasticity(models.sales, models.products)


def competitor_price_levels(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each competitor's price level, adjusted for product mix.

    A simple mean would make a seller of high-end products look overpriced. An index of 95 means 5%
    below the market for the same products.
    """
    return prices.estimate_competitor_price_levels(
        Models(spark, lake_dir, warehouse_dir).prices
    )
