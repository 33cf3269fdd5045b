"""Approximate aggregation jobs that trade a small, known error for much less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import sketches
from tillhouse.plans import tables
from tillhouse.plans.models import Models
from tillhouse.sources.warehouse import Warehouse


def approx_unique_customers(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store daily customer sketches and estimate distinct customers per day, month and year.

    Exact distinct counts are not additive, but sketches can be merged, so any period can be
    estimated without rescanning the sales. The typical error is below 1%.
    """
    daily_sketches = sketches.daily_customer_sketches(
        Models(spark, lake_dir, warehouse_dir).sales
    )
    stored_sketches = Warehouse(spark, warehouse_dir).publish(
        tables.CUSTOMER_SKETCHES, daily_sketches
    )
    return sketches.approx_unique_customers(stored_sketches)


def approx_ticket_percentiles(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the median and upper percentiles of sale value per month and channel.

    The average ticket hides the impact of a few large sales. Each estimate is an observed value
    with a rank error of at most 0.1%.
    """
    return sketches.approx_ticket_percentiles(
        Models(spark, lake_dir, warehouse_dir).sales
    )


def approx_revenue_rank(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each customer's revenue rank without a global sort.

    ``top_share`` is the percent rank by descending revenue, accurate to within 0.01. Equal revenues
    get the same rank.
    """
    return sketches.approx_revenue_rank(Models(spark, lake_dir, warehouse_dir).sales)


def approx_best_sellers(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find each month's most frequently sold products, with approximate counts.

    Includes every product in at least 0.5% of the month's sale rows, and none below 0.4%.
    """
    return sketches.approx_best_sellers(Models(spark, lake_dir, warehouse_dir).sales)
