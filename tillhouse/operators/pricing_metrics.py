"""Pricing mart metrics for the pricing dashboard, the daily report and the export.

Functions that accept `by` group their results by those columns. Combine them with
`explode_category_filters` to compute all-products and per-category metrics in one pass.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import clip_lower
from tillhouse.functions.labels import CHEAPER_THAN_ALL, MORE_EXPENSIVE_THAN_ALL
from tillhouse.functions.text import format_currency, format_integer, format_percent
from tillhouse.operators.frames import all_not_null, create_local_df
from tillhouse.operators.marts import PRODUCT_IDENTITY, gap_order
from tillhouse.operators.ordered import top_n_rows, with_line_numbers

CATEGORY_FILTER_COLUMNS = ("scope", "category")
ALL_PRODUCTS, ONE_CATEGORY = "all", "category"


def available_categories(pricing: DataFrame) -> DataFrame:
    """Return the sorted, distinct non-null categories for the dashboard filter."""
    return (
        pricing.filter(all_not_null("category"))
        .select("category")
        .distinct()
        .orderBy("category")
    )


def filter_categories(pricing: DataFrame, categories: Collection[str]) -> DataFrame:
    """Filter products to the given categories; an empty selection keeps all products."""
    return (
        pricing.filter(F.col("category").isin(list(categories)))
        if categories
        else pricing
    )


def explode_category_filters(pricing: DataFrame) -> DataFrame:
    """Return one row per product and matching filter option (`CATEGORY_FILTER_COLUMNS`)."""
    scopes = F.array(
        F.lit(ALL_PRODUCTS), F.when(all_not_null("category"), ONE_CATEGORY)
    )
    scoped = pricing.withColumn("scope", F.explode(F.array_compact(scopes)))
    return scoped.withColumn(
        "category", F.when(F.col("scope") == ONE_CATEGORY, F.col("category"))
    )


def pricing_kpis(pricing: DataFrame, *by: str) -> DataFrame:
    """Compute the product count, counts priced above or below all competitors, and mean gap."""
    return pricing.groupBy(*by).agg(
        F.count("price_position").alias("products"),
        F.count_if(_is_most_expensive()).alias("dearer_than_all"),
        F.count_if(F.col("price_position") == CHEAPER_THAN_ALL).alias(
            "cheaper_than_all"
        ),
        F.avg("gap_vs_avg_pct").alias("avg_gap_pct"),
    )


def pricing_dashboard(pricing: DataFrame) -> DataFrame:
    """Compute `pricing_kpis` across all input products and per category."""
    # The placeholder isn't counted as a product; it keeps the all-products row for empty input.
    placeholder = create_local_df(
        pricing.sparkSession, [(ALL_PRODUCTS,)], "scope string"
    )
    exploded = explode_category_filters(pricing).unionByName(
        placeholder, allowMissingColumns=True
    )
    return pricing_kpis(exploded, *CATEGORY_FILTER_COLUMNS)


def products_by_position(pricing: DataFrame, *by: str) -> DataFrame:
    """Return the count and share of products in each price position."""
    counts = pricing.groupBy(*by, "price_position").agg(F.count("*").alias("products"))
    share = F.col("products") / F.sum("products").over(Window.partitionBy(*by))
    return counts.withColumn("product_share", share)


def category_price_gap(pricing: DataFrame) -> DataFrame:
    """Return the mean price gap to competitors per category, highest first."""
    return (
        pricing.filter(all_not_null("category"))
        .groupBy("category")
        .agg(F.avg("gap_vs_avg_pct").alias("avg_gap_pct"))
        .orderBy(F.desc_nulls_last("avg_gap_pct"), "category")
    )


def price_volume_points(pricing: DataFrame) -> DataFrame:
    """Return scatter plot points of price gap against units sold, weighted by revenue.

    Weights are clipped to a minimum of 1 so that every point stays visible.
    """
    return pricing.select(
        "product_id",
        "product_name",
        "category",
        "our_price",
        "gap_vs_avg_pct",
        "units",
        "price_position",
        clip_lower(F.col("revenue")).alias("weight"),
    )


def price_alerts(pricing: DataFrame) -> DataFrame:
    """Return products priced above all their observed competitor prices, largest gap first."""
    return (
        pricing.filter(_is_most_expensive())
        .select(
            "product_id",
            "product_name",
            "category",
            "our_price",
            "competitor_max",
            "gap_vs_avg_pct",
        )
        .orderBy(F.desc_nulls_last("gap_vs_avg_pct"), "product_id")
    )


def position_summary(pricing: DataFrame) -> DataFrame:
    """Return product count, mean gap and revenue per price position, highest count first."""
    totals = pricing.groupBy("price_position").agg(
        F.count("*").alias("products"),
        F.avg("gap_vs_avg_pct").alias("avg_gap_pct"),
        F.sum("revenue").alias("revenue"),
    )
    return with_line_numbers(totals, [F.desc("products"), "price_position"])


def critical_products(pricing: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` products by price gap among those priced above all competitors.

    Null gaps sort first: they mean that the average competitor price is zero or negative.
    """
    return top_n_rows(pricing.filter(_is_most_expensive()), gap_order(), limit).select(
        "line_no",
        "product_id",
        "product_name",
        "category",
        "our_price",
        "competitor_avg",
        "gap_vs_avg_pct",
        "revenue",
    )


def formatted_pricing(pricing: DataFrame) -> DataFrame:
    """Return the mart in display order with Brazilian number formatting, for business users."""
    return pricing.orderBy(*gap_order()).select(
        *PRODUCT_IDENTITY,
        format_currency(F.col("our_price")).alias("price_text"),
        format_currency(F.col("revenue")).alias("revenue_text"),
        format_integer(F.col("units")).alias("units_text"),
        format_percent(F.col("gap_vs_avg_pct")).alias("gap_text"),
    )


def _is_most_expensive() -> Column:
    return F.col("price_position") == MORE_EXPENSIVE_THAN_ALL
