"""Customer analysis jobs. They read silver tables from the warehouse if given, else the lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import customer_analysis
from tillhouse.plans import defaults
from tillhouse.plans.models import Models


def segment_migration(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the customers who enter, stay in or leave each segment per month.

    Segments are based on cumulative revenue at month end, so returns can cause a downgrade. A
    customer is counted only in months with a purchase, and migrates from NEW in the first one.
    """
    return customer_analysis.compute_segment_migration(
        Models(spark, lake_dir, warehouse_dir).sales
    )


def cohort_retention(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute customer retention and revenue for cohorts defined by first-purchase month.

    Comparing cohorts at the same age shows whether retention is improving.
    """
    return customer_analysis.compute_cohort_retention(
        Models(spark, lake_dir, warehouse_dir).sales
    )


def vip_customers_at_risk(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = defaults.REPORT_DATE,
) -> DataFrame:
    """List the VIP and top-tier customers at risk of churn.

    A customer is at risk if inactive for over 90 days and for longer than their longest gap between
    consecutive purchases. These are the win-back candidates.
    """
    return customer_analysis.find_at_risk_customers(
        Models(spark, lake_dir, warehouse_dir).sales, as_of
    )


def segment_by_price_position(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute spend by customer segment and product price position.

    This shows whether high-value customers pay above-market prices. Sales of products with no
    competitor price get a null position.
    """
    models = Models(spark, lake_dir, warehouse_dir)
    return customer_analysis.compute_segment_spend_by_price_position(
        models.sales, models.products, models.prices
    )
