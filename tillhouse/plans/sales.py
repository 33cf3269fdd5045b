"""Sales analysis jobs. They read stored silver tables if given a warehouse, otherwise the lake."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import assortment, baskets, product_network, sales_analysis
from tillhouse.plans.models import Models


def hourly_sales_anomalies(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect outages and spikes: hours with unusually low or high sales counts.

    Each hour of each date with sales is compared with the same hour on the same weekday. An hour
    without sales counts as zero.
    """
    return sales_analysis.hourly_anomalies(Models(spark, lake_dir, warehouse_dir).sales)


def revenue_bridge(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split each category's monthly revenue change into volume, price, range and returns effects.

    This separates volume-driven growth from price-driven growth.
    """
    models = Models(spark, lake_dir, warehouse_dir)
    return assortment.build_revenue_bridge(models.sales, models.products)


def unique_customers_rollup(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count distinct customers per day, month and year, alongside estimates from hourly counts.

    The sales dashboard and the daily report can only sum hourly counts. This shows how far those
    estimates are from the exact distinct count.
    """
    return sales_analysis.unique_customers_rollup(
        Models(spark, lake_dir, warehouse_dir).sales
    )


def sales_cube(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate sales by channel, category and price tier, including all subtotals.

    ``grouped_by`` lists each row's grouping columns, which distinguishes subtotals from null
    dimension values. Each sale is counted once, and distinct customer counts are exact.
    """
    models = Models(spark, lake_dir, warehouse_dir)
    return sales_analysis.sales_cube(models.sales, models.products)


def revenue_trend(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute daily revenue per channel, with rolling seven-day and month-to-date totals.

    Rolling totals smooth out day-of-week seasonality, so the week-over-week change reflects the
    underlying trend. Windows span calendar days, including days without sales.
    """
    return sales_analysis.revenue_trend(Models(spark, lake_dir, warehouse_dir).sales)


def product_abc_classes(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank products by revenue and assign ABC classes at 80% and 95% of cumulative revenue.

    Class A products are the top priority for inventory and pricing. Products without positive
    revenue are excluded.
    """
    return sales_analysis.abc_classes(Models(spark, lake_dir, warehouse_dir).sales)


def discounts_and_returns(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize list price discounts and returns by category and month.

    Neither is visible in revenue alone. Discounts are measured against current list prices because
    the catalog has no price history.
    """
    models = Models(spark, lake_dir, warehouse_dir)
    return assortment.summarize_discounts_and_returns(models.sales, models.products)


def checkout_summary(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the checkout count, average size and average value per month and channel.

    A checkout is the set of sales with the same customer, channel and timestamp.
    """
    return baskets.summarize_checkouts(Models(spark, lake_dir, warehouse_dir).sales)


def _load_checkouts(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None
) -> baskets.Checkouts:
    return baskets.Checkouts.from_sales(Models(spark, lake_dir, warehouse_dir).sales)


def products_bought_together(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    min_pair_count: int = 3,
) -> DataFrame:
    """List product pairs that are frequently bought together, with their lift.

    A lift well above 1 indicates a bundle candidate. Checkouts of all sizes are included.
    """
    return baskets.find_frequent_pairs(
        _load_checkouts(spark, lake_dir, warehouse_dir), min_pair_count
    )


def product_families(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group products into families: the connected components of the co-purchase graph.

    A family can be priced as a group. Every sold product is in exactly one, possibly a singleton.
    """
    return product_network.product_families(
        _load_checkouts(spark, lake_dir, warehouse_dir)
    )


def product_centrality(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each product's centrality score in the co-purchase graph.

    Prices of central products have the widest impact on other sales. Scores average 1, and products
    that are only ever bought alone have no score.
    """
    return product_network.product_centrality(
        _load_checkouts(spark, lake_dir, warehouse_dir)
    )
