"""Assortment analysis: catalogue coverage, discounts, returns and the cost of price cuts.

Sales are aggregated per product, or per product and month, before joining to the catalogue.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import (
    MONEY_TYPE,
    percent_gap,
    safe_divide,
    prorate_amount,
    sum_or_zero,
    zero_if_null,
)
from tillhouse.functions.calendar import timestamp_ntz_literal
from tillhouse.operators.frames import all_not_null
from tillhouse.operators.market import current_price_alerts, current_prices
from tillhouse.operators.marts import deduplicate_products, product_sales
from tillhouse.sources.scratch import materialize


def compute_catalogue_coverage(
    products: DataFrame, prices: DataFrame, sales: DataFrame
) -> DataFrame:
    """Count unsold products and products missing from the pricing mart, per category.

    The mart only includes products with a competitor price, so ``unpriced_revenue`` is the
    revenue that has no competitor benchmark.
    """
    price_counts = (
        prices.filter(all_not_null("competitor_price")).groupBy("product_id").count()
    )
    sales_totals = product_sales(sales).withColumn("is_sold", F.lit(True))
    is_unpriced = F.isnull("count")
    return (
        deduplicate_products(products)
        .join(price_counts, "product_id", "left")
        .join(sales_totals, "product_id", "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.isnull("is_sold")).alias("unsold_products"),
            F.count_if(is_unpriced).alias("unpriced_products"),
            sum_or_zero("revenue").alias("revenue"),
            sum_or_zero(F.when(is_unpriced, F.col("revenue"))).alias(
                "unpriced_revenue"
            ),
        )
    )


def suggest_repricing(
    products: DataFrame,
    prices: DataFrame,
    sales: DataFrame,
    as_of: date,
    lookback_days: int = 28,
) -> DataFrame:
    """Suggest matching the highest current competitor price for products priced above it.

    ``cost_of_cut`` is the revenue lost if the units sold in the last `lookback_days` sold again at
    the suggested price. Only data from before `as_of` is used.
    """
    start = timestamp_ntz_literal(as_of - timedelta(lookback_days))
    end = timestamp_ntz_literal(as_of)
    alerts = current_price_alerts(
        products, current_prices(prices.filter(F.col("collected_at") < end))
    )
    recent_sales = product_sales(
        sales.filter((F.col("sold_at") >= start) & (F.col("sold_at") < end))
    )
    our_price = F.col("our_price")
    new_price = F.col("competitor_max")
    units = zero_if_null("units")
    return alerts.join(recent_sales, "product_id", "left").select(
        "product_id",
        "our_price",
        new_price.alias("suggested_price"),
        percent_gap(new_price, our_price).alias("change_pct"),
        units.alias("recent_units"),
        ((our_price - new_price) * units).cast(MONEY_TYPE).alias("cost_of_cut"),
    )


def summarize_discounts_and_returns(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the gap to list price and the return rate per month and category.

    Only complete sale rows for products with a positive list price are included.
    """
    quantity = F.col("quantity")
    monthly_sales = (
        sales.filter(all_not_null("product_id", "sold_at", "revenue"))
        .groupBy("product_id", F.trunc("sale_date", "month").alias("month_start"))
        .agg(
            sum_or_zero(F.when(quantity > 0, quantity)).alias("sold"),
            sum_or_zero(F.when(quantity > 0, F.col("revenue"))).alias("paid"),
            F.abs(sum_or_zero(F.when(quantity < 0, quantity))).alias("returned"),
        )
    )
    list_revenue = F.sum(F.col("our_price") * F.col("sold"))
    return (
        monthly_sales.join(
            deduplicate_products(products).filter(F.col("our_price") > 0), "product_id"
        )
        .groupBy("month_start", "category")
        .agg(
            F.sum("sold").alias("units_sold"),
            F.sum("paid").alias("gross_revenue"),
            percent_gap(F.sum("paid"), list_revenue).alias("gap_vs_list_pct"),
            F.sum("returned").alias("units_returned"),
            safe_divide(100 * F.sum("returned"), F.sum("sold")).alias("return_pct"),
        )
    )


def build_revenue_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into four additive effects.

    For a product sold in both months, ``volume_effect`` is the change in units at the prior average
    price, and ``price_effect`` is the remainder. Products sold in only one month contribute to
    ``range_effect``, and returns to ``returns_effect``. Incomplete sale rows are excluded.
    """
    quantity = F.col("quantity")
    revenue = F.col("revenue")
    month = F.col("month_start")
    metrics = {
        "units": F.when(quantity > 0, quantity),
        "sold": F.when(quantity > 0, revenue),
        "returned": F.when(quantity < 0, revenue),
    }
    monthly_sales = materialize(
        sales.filter(all_not_null("product_id", "sold_at", "revenue"))
        .groupBy("product_id", F.trunc("sale_date", "month").alias("month_start"))
        .agg(*(F.sum(value).alias(name) for name, value in metrics.items()))
    )
    min_month, max_month = (
        monthly_sales.agg(agg_fn(month)).scalar() for agg_fn in (F.min, F.max)
    )
    # Emit each row twice: for its own month, and as the baseline for the next month.
    month_over_month = (
        monthly_sales.withColumn("ago", F.explode(F.lit([0, 1])))
        .withColumn("month_start", F.add_months(month, "ago"))
        .filter((month > min_month) & (month <= max_month))
        .groupBy("product_id", month)
        .agg(
            *(
                sum_or_zero(F.when(F.col("ago") == lag, F.col(name))).alias(
                    name + suffix
                )
                for name in metrics
                for lag, suffix in enumerate(["", "_before"])
            )
        )
    )
    units, gross_sales, refunds = map(F.col, metrics)
    prev_units, prev_gross_sales, prev_refunds = (
        F.col(f"{name}_before") for name in metrics
    )
    sold_in_both = (units > 0) & (prev_units > 0)
    sales_change = gross_sales - prev_gross_sales
    volume_effect = prorate_amount(prev_gross_sales, units - prev_units, prev_units)
    effects = {
        "previous_revenue": prev_gross_sales + prev_refunds,
        "revenue": gross_sales + refunds,
        "volume_effect": F.when(sold_in_both, volume_effect),
        "price_effect": F.when(sold_in_both, sales_change - volume_effect),
        "range_effect": F.when(~sold_in_both, sales_change),
        "returns_effect": refunds - prev_refunds,
    }
    return (
        month_over_month.join(deduplicate_products(products), "product_id", "left")
        .groupBy(month, "category")
        .agg(*(sum_or_zero(effect).alias(name) for name, effect in effects.items()))
    )
