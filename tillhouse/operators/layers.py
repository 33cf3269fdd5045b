"""Row-preserving bronze and silver transformations, with no filtering, merging or cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import line_revenue
from tillhouse.functions.calendar import (
    derive_calendar_columns,
    event_date,
    parse_local_time,
)
from tillhouse.functions.labels import price_tier
from tillhouse.sources.schemas import COMPETITOR_PRICES, CUSTOMERS, PRODUCTS, Source

TIME_OK = "ok"
TIME_MISSING = "missing"
TIME_UNREADABLE = "unreadable"


def bronze(raw: DataFrame, source: Source) -> DataFrame:
    """Select the source schema's columns so that new upstream columns don't propagate downstream."""
    return raw.select(*source.columns)


def silver_sales(sales: DataFrame, *carried: str) -> DataFrame:
    """Return sales with revenue and calendar columns, then the `carried` passthrough columns."""
    return sales.select(
        "sale_id",
        "customer_id",
        "product_id",
        "quantity",
        F.col("unit_price").alias("sale_price"),
        "sold_at",
        "channel",
        line_revenue(F.col("quantity"), F.col("unit_price")).alias("revenue"),
        *(
            column.alias(name)
            for name, column in derive_calendar_columns(F.col("sold_at")).items()
        ),
        *carried,
    )


def silver_customers(customers: DataFrame) -> DataFrame:
    """Select the customer schema's columns unchanged."""
    return customers.select(*CUSTOMERS.columns)


def silver_products(products: DataFrame) -> DataFrame:
    """Return products with their price tier."""
    return products.select(
        *PRODUCTS.columns, price_tier(F.col("list_price")).alias("price_tier")
    )


def silver_competitor_prices(prices: DataFrame) -> DataFrame:
    """Return competitor prices with their collection date."""
    collected_date = event_date(F.col("collected_at")).alias("collected_date")
    return prices.select(*COMPETITOR_PRICES.columns, collected_date)


def silver_text_sales(export: DataFrame) -> DataFrame:
    """Parse string timestamps and apply `silver_sales`, keeping the raw text and parse status."""
    parse_status = (
        F.when(F.isnull("sold_at_text"), TIME_MISSING)
        .when(F.isnull("sold_at"), TIME_UNREADABLE)
        .otherwise(TIME_OK)
    )
    parsed = (
        export.withColumnRenamed("sold_at", "sold_at_text")
        .withColumn("sold_at", parse_local_time(F.col("sold_at_text")))
        .withColumn("time_status", parse_status)
    )
    return silver_sales(parsed, "sold_at_text", "time_status")
