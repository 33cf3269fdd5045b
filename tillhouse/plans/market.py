"""Competitor pricing jobs. They read stored silver tables if given a warehouse, else the lake."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import assortment, market, market_timeline
from tillhouse.plans import defaults
from tillhouse.plans.models import Models
from tillhouse.plans.rules import PRICE_FRESHNESS
from tillhouse.sources.schemas import LIST_PRICE_HISTORY


def current_price_position(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify each list price relative to the latest competitor prices.

    The pricing mart is weighted toward historical prices and frequently scraped competitors. This
    job counts each competitor once, using its latest positive price.
    """
    models = Models(spark, lake_dir, warehouse_dir)
    return market.current_price_position(models.products, models.prices)


def sales_vs_market_price(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each sale price with the lowest competitor price as of the time of sale.

    Returns one row per input sales row. Prices collected after the sale are ignored, so the gap
    reflects what the customer could have seen.
    """
    models = Models(spark, lake_dir, warehouse_dir)
    return market_timeline.sales_vs_market_price(models.sales, models.prices)


def price_position_history(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each product's price position periods with the sales totals for each period.

    Shows whether a product sells less while priced above the market. Our historical prices come
    from the lake's list price history.
    """
    models = Models(spark, lake_dir, warehouse_dir)
    periods = market_timeline.position_periods(
        models.lake.read(LIST_PRICE_HISTORY), models.prices
    )
    return market_timeline.with_period_sales(periods, models.sales)


def competitor_price_moves(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the count and average size of price increases and cuts per competitor and month.

    Shows who reprices often and who leads a price war. Each observation is compared with the
    previous one for the same product and competitor.
    """
    return market.price_change_stats(Models(spark, lake_dir, warehouse_dir).prices)


def competitor_undercutting(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report which competitors undercut our prices in each category, using current prices.

    Returns one row per competitor and category. A price index below 100 means cheaper than us.
    """
    models = Models(spark, lake_dir, warehouse_dir)
    return market.competitor_undercutting(models.products, models.prices)


def competitor_price_outliers(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the competitor price outliers that distort a product's benchmark.

    Outliers are prices above three times, or below a third of, the product's median, and are
    usually collection errors. Products with fewer than five positive prices are skipped.
    """
    return market.price_outliers(Models(spark, lake_dir, warehouse_dir).prices)


def competitor_feed_freshness(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = defaults.REPORT_TIME,
) -> DataFrame:
    """Count the products with fresh, stale or missing prices in each competitor's feed.

    `source_freshness` passes if any price is recent. This job applies the same thresholds to every
    combination of catalogue product and competitor.
    """
    models = Models(spark, lake_dir, warehouse_dir)
    return market.feed_freshness(models.products, models.prices, PRICE_FRESHNESS, as_of)


def catalogue_coverage(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the unsold products and those without a competitor price in each category.

    Complements the pricing mart, which only includes products with a competitor price.
    """
    models = Models(spark, lake_dir, warehouse_dir)
    return assortment.compute_catalogue_coverage(
        models.products, models.prices, models.sales
    )


def repricing_suggestions(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = defaults.REPORT_DATE,
) -> DataFrame:
    """Suggest the price cut that would resolve each price alert and estimate its cost.

    The suggested price is the highest current competitor price. The cost estimate assumes the same
    sales volume as in the last four weeks.
    """
    models = Models(spark, lake_dir, warehouse_dir)
    return assortment.suggest_repricing(
        models.products, models.prices, models.sales, as_of
    )
