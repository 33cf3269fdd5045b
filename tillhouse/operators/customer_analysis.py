"""Customer behaviour over time, computed from silver sales.

Sales are first aggregated per customer and day or month. This bounds every window partition by
the number of calendar periods, even for the walk-in account.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import sum_or_zero, zero_if_null
from tillhouse.functions.calendar import timestamp_ntz_literal
from tillhouse.functions.labels import (
    REGULAR,
    DEFAULT_THRESHOLDS,
    SegmentThresholds,
    customer_segment,
)
from tillhouse.operators.frames import all_not_null
from tillhouse.operators.marts import (
    CUSTOMER_IDENTITY,
    deduplicate_products,
    compare_with_competitors,
    price_statistics,
    filter_has_competitor_data,
    with_segment,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize_if_large

NEW_CUSTOMER = "NEW"


def compute_customer_totals(
    sales: DataFrame, thresholds: SegmentThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute totals, first and last purchase and segment per customer. Supports streaming."""
    totals = (
        sales.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("sale_rows"),
            F.sum("revenue").alias("revenue"),
            F.min("sale_date").alias("first_purchase"),
            F.max("sale_date").alias("last_purchase"),
        )
    )
    return with_segment(totals, thresholds)


def summarize_segment_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Aggregate customers and revenue per segment transition between two customer mart builds."""
    # Null struct fields compare as equal, which keeps unknown customers in the join.
    customer_key = F.struct(*CUSTOMER_IDENTITY).alias("customer")
    old = before.select(customer_key, F.col("segment").alias("segment_before"))
    new = after.select(customer_key, F.col("segment").alias("segment_after"), "revenue")
    return (
        old.join(new, "customer")
        .groupBy("segment_before", "segment_after")
        .agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    )


def _aggregate_customer_months(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(all_not_null("customer_id", "sold_at"))
        .groupBy("customer_id", F.trunc("sale_date", "month").alias("month_start"))
        .agg(sum_or_zero("revenue").alias("revenue"))
    )


def compute_segment_migration(
    sales: DataFrame, thresholds: SegmentThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count each month's active customers per segment transition, based on cumulative revenue."""
    by_month = Window.partitionBy("customer_id").orderBy("month_start")
    return (
        _aggregate_customer_months(sales)
        .withColumn(
            "segment_after",
            customer_segment(F.sum("revenue").over(by_month), thresholds),
        )
        .withColumn(
            "segment_before", F.lag("segment_after", 1, NEW_CUSTOMER).over(by_month)
        )
        .groupBy("month_start", "segment_before", "segment_after")
        .agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    months_since = F.months_between("month_start", "cohort_month").cast("int")
    cohort_activity = (
        _aggregate_customer_months(sales)
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    # Every customer is active in their first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def find_at_risk_customers(
    sales: DataFrame,
    as_of: date,
    inactive_days: int = 90,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find VIP and top-tier customers inactive beyond `inactive_days` and any earlier gap."""
    daily_sales = (
        sales.filter(
            all_not_null("customer_id")
            & (F.col("sold_at") < timestamp_ntz_literal(as_of))
        )
        .groupBy("customer_id", "sale_date")
        .agg(F.sum("revenue").alias("revenue"))
    )
    prev_sale_date = F.lag("sale_date").over(
        Window.partitionBy("customer_id").orderBy("sale_date")
    )
    customers = (
        daily_sales.withColumn("gap", F.datediff("sale_date", prev_sale_date))
        .groupBy("customer_id")
        .agg(
            customer_segment(F.sum("revenue"), thresholds).alias("segment"),
            F.sum("revenue").alias("revenue"),
            F.max("sale_date").alias("last_purchase"),
            F.datediff(F.lit(as_of), F.max("sale_date")).alias("days_silent"),
            zero_if_null(F.max("gap")).alias("longest_gap_days"),
        )
    )
    is_overdue = F.col("days_silent") > F.greatest(
        "longest_gap_days", F.lit(inactive_days)
    )
    return customers.filter((F.col("segment") != REGULAR) & is_overdue)


def compute_segment_spend_by_price_position(
    sales: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Aggregate spend by customer segment and price position, counting each sale exactly once."""
    comparison = compare_with_competitors(
        deduplicate_products(products), price_statistics(prices)
    )
    positions = filter_has_competitor_data(comparison).select(
        "product_id", "price_position"
    )
    facts = sales.select("product_id", "customer_id", "revenue")
    spend = (
        lookup_join(facts, materialize_if_large(positions), ["product_id"])
        .groupBy("customer_id", "price_position")
        .agg(F.count("*").alias("sale_rows"), F.sum("revenue").alias("revenue"))
    )
    # Each window partition has only one row per price position.
    customer_revenue = F.sum("revenue").over(Window.partitionBy("customer_id"))
    return (
        spend.withColumn("segment", customer_segment(customer_revenue, thresholds))
        .groupBy("segment", "price_position")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.count("customer_id").alias("customers"),
            F.sum("revenue").alias("revenue"),
        )
    )
