"""Hourly sales mart metrics for the sales dashboard and the daily report.

Functions that accept `by` group their results by those columns. Combine them with
`explode_month_filters` to compute metrics for every month filter option in one pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import ratio_or_zero, sum_or_zero
from tillhouse.functions.calendar import ALL_MONTHS, month_label
from tillhouse.functions.text import format_currency, format_integer
from tillhouse.operators.frames import all_not_null, create_local_df
from tillhouse.operators.ordered import top_n_rows


def available_months(hourly: DataFrame) -> DataFrame:
    """Return the month numbers that have sales, with their labels."""
    months = hourly.filter(all_not_null("sale_month")).select("sale_month").distinct()
    return months.withColumn("month_label", month_label(F.col("sale_month"))).orderBy(
        "sale_month"
    )


def filter_month(hourly: DataFrame, month: int) -> DataFrame:
    """Filter to one month number across all years; `ALL_MONTHS` keeps all rows."""
    return (
        hourly if month == ALL_MONTHS else hourly.filter(F.col("sale_month") == month)
    )


def explode_month_filters(hourly: DataFrame) -> DataFrame:
    """Return one row per hour and matching filter option, with the option in ``sale_month``."""
    filter_options = F.array_compact(F.array(F.lit(ALL_MONTHS), "sale_month"))
    return hourly.withColumn("sale_month", F.explode(filter_options))


def sales_kpis(hourly: DataFrame, *by: str) -> DataFrame:
    """Compute revenue, sale count, average ticket and the sum of daily peak-hour customer counts.

    Hourly distinct counts aren't additive; use `unique_customers_rollup` for exact customer counts.
    """
    daily = hourly.groupBy(*by, "sale_date").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("sale_count").alias("sale_count"),
        F.max("unique_customers").alias("peak"),
    )
    revenue = sum_or_zero("revenue")
    sale_count = sum_or_zero("sale_count")
    return daily.groupBy(*by).agg(
        revenue.alias("revenue"),
        sale_count.alias("sale_count"),
        ratio_or_zero(revenue, sale_count).alias("avg_ticket"),
        sum_or_zero(F.when(all_not_null("sale_date"), F.col("peak"))).alias(
            "peak_hour_customers"
        ),
    )


def sales_dashboard(hourly: DataFrame) -> DataFrame:
    """Compute `sales_kpis` for every month filter option, with formatted display columns."""
    # The placeholder doesn't affect totals; it keeps the all-months row when there are no sales.
    placeholder = create_local_df(
        hourly.sparkSession, [(ALL_MONTHS,)], "sale_month int"
    )
    exploded = explode_month_filters(hourly).unionByName(
        placeholder, allowMissingColumns=True
    )
    return sales_kpis(exploded, "sale_month").select(
        "sale_month",
        month_label(F.col("sale_month")).alias("month_label"),
        "revenue",
        "sale_count",
        "avg_ticket",
        "peak_hour_customers",
        format_currency(F.col("revenue")).alias("revenue_text"),
        format_integer(F.col("sale_count")).alias("sale_count_text"),
    )


def daily_revenue(hourly: DataFrame) -> DataFrame:
    """Return revenue for each date with sales, oldest first."""
    by_date = hourly.filter(all_not_null("sale_date")).groupBy("sale_date")
    return by_date.agg(sum_or_zero("revenue").alias("revenue")).orderBy("sale_date")


def weekday_revenue(hourly: DataFrame, *by: str) -> DataFrame:
    """Return revenue per weekday, from Monday (1) to Sunday (7)."""
    return (
        hourly.filter(all_not_null("sale_date"))
        .groupBy(
            *by, (F.weekday("sale_date") + 1).alias("weekday_order"), "weekday_name"
        )
        .agg(sum_or_zero("revenue").alias("revenue"))
        .orderBy(*by, "weekday_order")
    )


def sales_by_hour(hourly: DataFrame, *by: str) -> DataFrame:
    """Return the number of sales per hour of the day."""
    return (
        hourly.filter(all_not_null("sale_hour"))
        .groupBy(*by, "sale_hour")
        .agg(F.sum("sale_count").alias("sale_count"))
        .orderBy(*by, "sale_hour")
    )


def daily_sales_summary(hourly: DataFrame) -> DataFrame:
    """Sum revenue, sales and hourly customer counts per date, and average the hourly tickets."""
    return hourly.groupBy("sale_date", "weekday_name").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("sale_count").alias("sale_count"),
        F.sum("unique_customers").alias("customer_hours"),
        F.avg("avg_ticket").alias("avg_ticket"),
    )


def recent_sales_days(hourly: DataFrame, days: int = 7) -> DataFrame:
    """Return `daily_sales_summary` for the latest dates with sales; null dates sort first."""
    return top_n_rows(
        daily_sales_summary(hourly), [F.desc_nulls_first("sale_date")], days
    )
