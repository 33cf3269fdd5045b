"""Jobs that build the tables for the sales, customer and pricing dashboards.

Given a warehouse, each job reads the stored mart; otherwise it derives the mart from the lake.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.calendar import ALL_MONTHS
from tillhouse.functions.labels import TOP_TIER
from tillhouse.operators import customer_metrics, pricing_metrics, sales_metrics
from tillhouse.plans.models import Models


def available_months(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the options for the sales dashboard's month filter.

    Each option is a month number across all years, so January covers every January with sales.
    """
    return sales_metrics.available_months(Models(spark, lake_dir, warehouse_dir).hourly)


def sales_dashboard(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the sales dashboard KPIs for every month filter option.

    Returns one row per month number, plus month 0 for all sales including those without a date, so
    the dashboard can switch months without another query.
    """
    return sales_metrics.sales_dashboard(Models(spark, lake_dir, warehouse_dir).hourly)


def daily_revenue(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    month: int = ALL_MONTHS,
) -> DataFrame:
    """Compute daily revenue, optionally filtered to one month.

    This is the sales dashboard's main time series, in ascending date order. Dates without sales
    have no row, and sales without a date are excluded.
    """
    hourly = Models(spark, lake_dir, warehouse_dir).hourly
    return sales_metrics.daily_revenue(sales_metrics.filter_month(hourly, month))


def weekday_revenue(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute revenue by weekday for every month filter option.

    This shows which days of the week generate the most revenue. Month 0 represents all months.
    """
    exploded = sales_metrics.explode_month_filters(
        Models(spark, lake_dir, warehouse_dir).hourly
    )
    return sales_metrics.weekday_revenue(exploded, "sale_month")


def sales_by_hour(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count sales by hour of day for every month filter option.

    This shows the peak hours. A sale ID is counted once in each hour in which it appears.
    """
    exploded = sales_metrics.explode_month_filters(
        Models(spark, lake_dir, warehouse_dir).hourly
    )
    return sales_metrics.sales_by_hour(exploded, "sale_month")


def customer_dashboard(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the customer dashboard KPIs.

    Always returns one row: customer count, VIP count, VIP revenue and average ticket.
    """
    return customer_metrics.compute_customer_kpis(
        Models(spark, lake_dir, warehouse_dir).segments
    )


def segment_shares(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the customer count, customer share and revenue of each segment.

    These feed the customer dashboard's revenue concentration charts.
    """
    return customer_metrics.compute_segment_shares(
        Models(spark, lake_dir, warehouse_dir).segments
    )


def customers_by_state(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count customers by state, in descending order of count.

    This shows the geographic distribution of customers. State values are not normalized, and
    customers with a null state are excluded.
    """
    return customer_metrics.count_customers_by_state(
        Models(spark, lake_dir, warehouse_dir).segments
    )


def top_customers(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    count: int = 10,
) -> DataFrame:
    """List the top `count` customers by revenue.

    Ties never add extra rows. As in the mart, customers with null revenue rank first.
    """
    return customer_metrics.get_top_customers(
        Models(spark, lake_dir, warehouse_dir).segments, count
    )


def segment_customer_list(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    segment: str = TOP_TIER,
) -> DataFrame:
    """List the customers in one segment, or in "all", with their overall ranks.

    This is the customer dashboard's detail table, which account managers use to plan outreach.
    """
    ranked = Models(spark, lake_dir, warehouse_dir).ranked_segments
    return customer_metrics.filter_segment(ranked, segment)


def _selected_products(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None,
    categories: Sequence[str],
) -> DataFrame:
    pricing = Models(spark, lake_dir, warehouse_dir).pricing
    return pricing_metrics.filter_categories(pricing, categories)


def available_categories(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the options for the pricing dashboard's category filter.

    Only categories with a product in the pricing mart are included.
    """
    return pricing_metrics.available_categories(
        Models(spark, lake_dir, warehouse_dir).pricing
    )


def pricing_dashboard(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Compute the pricing dashboard KPIs for the selected categories, overall and per category.

    The row with scope "all" covers the whole selection. An empty selection includes every product,
    even those without a category.
    """
    products = _selected_products(spark, lake_dir, warehouse_dir, categories)
    return pricing_metrics.pricing_dashboard(products)


def products_by_position(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Count products by price position for the selected categories, overall and per category.

    Shares sum to 1 within each scope and show whether prices tend to be above or below the market.
    """
    products = _selected_products(spark, lake_dir, warehouse_dir, categories)
    exploded = pricing_metrics.explode_category_filters(products)
    return pricing_metrics.products_by_position(
        exploded, *pricing_metrics.CATEGORY_FILTER_COLUMNS
    )


def category_price_gap(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Compute each category's average price gap to competitors, in descending order.

    This shows where to look first for overpricing. The average is not weighted by sales.
    """
    products = _selected_products(spark, lake_dir, warehouse_dir, categories)
    return pricing_metrics.category_price_gap(products)


def price_volume_points(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Return the data points for the chart of price gap against units sold.

    One row per product in the pricing mart. The chart shows whether overpriced products sell less.
    """
    products = _selected_products(spark, lake_dir, warehouse_dir, categories)
    return pricing_metrics.price_volume_points(products)


def price_alerts(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    categories: Sequence[str] = (),
) -> DataFrame:
    """List the products priced above all of their observed competitor prices.

    These are the candidates for a price cut, largest gap first. Historical observations are
    included; `current_price_position` uses only the latest.
    """
    products = _selected_products(spark, lake_dir, warehouse_dir, categories)
    return pricing_metrics.price_alerts(products)
