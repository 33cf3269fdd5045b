"""Jobs for the daily executive report, its individual sections and the pricing export."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import customer_metrics, pricing_metrics, sales_metrics
from tillhouse.operators.frames import with_label_columns, union_all
from tillhouse.plans import defaults, tables
from tillhouse.plans.models import Models, warehouse_with_marts
from tillhouse.sources.warehouse import Warehouse


def recent_sales_days(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Return the report's sales section: metrics for the most recent dates with sales.

    Sales with a null date sort first so that they are noticed, and count as one of the `days` rows
    returned.
    """
    hourly_df = Models(spark, lake_dir, warehouse_dir).hourly
    return sales_metrics.recent_sales_days(hourly_df, days).drop("line_no")


def daily_sales_summary(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the report's sales metrics for every date.

    Customer counts are summed across hours, so a customer who buys in two hours is counted twice.
    """
    return sales_metrics.daily_sales_summary(
        Models(spark, lake_dir, warehouse_dir).hourly
    )


def segment_summary(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the report's customer section: customer count and revenue metrics per segment.

    One row per segment, sorted by revenue descending. Averages weight all customers equally.
    """
    return customer_metrics.segment_summary(
        Models(spark, lake_dir, warehouse_dir).segments
    )


def position_summary(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the report's pricing section: product count, price gap and revenue per price position.

    Shows how much revenue comes from products priced above or below the market. Rows are sorted by
    product count descending.
    """
    return pricing_metrics.position_summary(
        Models(spark, lake_dir, warehouse_dir).pricing
    )


def critical_products(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the report's alert section: the most overpriced products.

    Products priced above all competitors are ranked by their gap to the average competitor price.
    """
    return pricing_metrics.critical_products(
        Models(spark, lake_dir, warehouse_dir).pricing, count
    )


def daily_report(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    report_date: date = defaults.REPORT_DATE,
) -> DataFrame:
    """Publish the four report sections under `report_date` and return one report line per row.

    The date labels the report without filtering its data, and a rerun overwrites that report. The
    sections are unioned into one table with all their columns, so they are published atomically.
    """
    warehouse = warehouse_with_marts(spark, lake_dir, warehouse_dir)
    hourly_df, segments_df, pricing_df = map(warehouse.read, tables.MARTS)
    sections = {
        "recent_sales_days": sales_metrics.recent_sales_days(hourly_df),
        "segment_summary": customer_metrics.segment_summary(segments_df),
        "position_summary": pricing_metrics.position_summary(pricing_df),
        "critical_products": pricing_metrics.critical_products(pricing_df),
    }
    labeled_dfs = (
        with_label_columns(df, report_date=report_date, section=s)
        for s, df in sections.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
    )
    report_df = warehouse.publish(tables.daily_report_spec(report_date), combined_df)
    days_df, customers_df, positions_df, alerts_df = (
        report_df.filter(F.col("section") == s) for s in sections
    )
    return union_all(
        [
            _to_report_lines(days_df, "sale_date", F.col("sale_count"), "avg_ticket"),
            _to_report_lines(customers_df, "segment", F.col("customers"), "avg_ticket"),
            _to_report_lines(
                positions_df, "price_position", F.col("products"), "avg_gap_pct"
            ),
            _to_report_lines(alerts_df, "product_name", F.lit(None), "gap_vs_avg_pct"),
        ]
    )


def _to_report_lines(
    df: DataFrame, label_column: str, item_count: Column, measure_column: str
) -> DataFrame:
    return df.select(
        "section",
        "line_no",
        F.col(label_column).cast("string").alias("label"),
        item_count.cast("long").alias("item_count"),
        "revenue",
        F.col(measure_column).alias("measure"),
    )


def formatted_pricing_export(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the pricing mart with Brazilian number formats, and return the written rows.

    Rows are sorted by price gap, largest first, when the output files are read in filename order.
    """
    export_df = pricing_metrics.formatted_pricing(
        Models(spark, lake_dir, warehouse_dir).pricing
    )
    return Warehouse(spark, warehouse_dir).publish(tables.PRICING_EXPORT, export_df)
