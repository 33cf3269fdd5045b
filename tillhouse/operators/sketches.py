"""Sketch-based approximations for metrics whose exact computation needs a large shuffle."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import all_not_null
from tillhouse.operators.sales_analysis import calendar_periods
from tillhouse.sources.scratch import materialize

# 2^15 HyperLogLog registers: 32 KB per day and a standard error of 0.6%.
_HLL_BITS = 15

TICKET_PERCENTILES = (50, 90, 99)


def daily_customer_sketches(sales: DataFrame) -> DataFrame:
    """Compute the sale row count and a HyperLogLog sketch of customer IDs for each date."""
    return (
        sales.filter(all_not_null("sold_at", "customer_id"))
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("sale_rows"),
            F.hll_sketch_agg("customer_id", _HLL_BITS).alias("customers"),
        )
    )


def approx_unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, month and year by merging `daily_customer_sketches`."""
    return (
        sketches.select("*", calendar_periods(F.col("sale_date")))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def approx_ticket_percentiles(sales: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate sale value percentiles per month and channel, with ranks within `rank_error`."""
    probabilities = [percentile / 100 for percentile in TICKET_PERCENTILES]
    aggregated = (
        sales.filter(all_not_null("sold_at", "revenue"))
        .groupBy(F.trunc("sale_date", "month").alias("month_start"), "channel")
        .agg(
            F.count("*").alias("sale_rows"),
            F.percentile_approx(
                "revenue", probabilities, math.ceil(1 / rank_error)
            ).alias("values"),
        )
    )
    percentiles = {
        f"p{p}": F.col("values")[index] for index, p in enumerate(TICKET_PERCENTILES)
    }
    return aggregated.withColumns(percentiles).drop("values")


def approx_revenue_rank(sales: DataFrame, num_buckets: int = 250) -> DataFrame:
    """Estimate each customer's percent rank by descending revenue, to within 2 / `num_buckets`.

    Revenues are bucketed by binary search over approximate quantiles, which avoids a global sort.
    """
    customer_revenue = materialize(
        sales.filter(all_not_null("customer_id", "revenue"))
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("revenue"))
    ).withColumn("amount", F.col("revenue").cast("double"))
    probabilities = [index / num_buckets for index in range(num_buckets + 1)]
    quantiles = customer_revenue.approxQuantile(
        "amount", probabilities, 0.25 / num_buckets
    ) or [0.0]

    # Duplicate quantile values keep the highest cumulative probability.
    cdf = dict(zip(quantiles, probabilities))
    bucketizer = Bucketizer(
        splits=[-math.inf, *cdf, math.inf], inputCol="amount", outputCol="band"
    )
    top_shares = F.lit([1.0, *(1 - probability for probability in cdf.values())])
    return bucketizer.transform(customer_revenue).select(
        "customer_id",
        "revenue",
        top_shares[F.col("band").cast("int")].alias("top_share"),
    )


def approx_best_sellers(
    sales: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find the products that appear in at least `min_share` of each month's sale rows.

    Counts are accurate to within `max_error`, as a fraction of the month's rows. Products up to
    2 * `max_error` below `min_share` may also be included.
    """
    share_threshold = min_share - max_error
    # A frequent-items sketch that tracks k items has a count error below 4 / k of the rows.
    top_k_expr = f"approx_top_k(product_id, {math.ceil(2 / share_threshold)}, {math.ceil(4 / max_error)})"
    monthly_top_k = (
        sales.filter(all_not_null("sold_at", "product_id"))
        .groupBy(F.trunc("sale_date", "month").alias("month_start"))
        .agg(F.count("*").alias("month_rows"), F.expr(top_k_expr).alias("top"))
    )
    return (
        monthly_top_k.select("*", F.inline("top").alias("product_id", "approx_rows"))
        .filter(F.col("approx_rows") >= share_threshold * F.col("month_rows"))
        .select("month_start", "product_id", "month_rows", "approx_rows")
    )
