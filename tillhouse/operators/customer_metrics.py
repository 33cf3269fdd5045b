"""Metrics for the customer page and the daily report, computed from the customer segment mart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.labels import SEGMENTS, VIP
from tillhouse.functions.text import format_currency
from tillhouse.operators.frames import all_not_null
from tillhouse.operators.marts import CUSTOMER_IDENTITY, revenue_order
from tillhouse.operators.ordered import top_n_rows, with_line_numbers, rank_rows

ALL_SEGMENTS = "all"


def filter_segment(segments: DataFrame, segment: str) -> DataFrame:
    """Filter customers to one segment, or keep them all for `ALL_SEGMENTS`."""
    if segment == ALL_SEGMENTS:
        return segments
    if segment not in SEGMENTS:
        raise ValueError(
            f"Unknown segment {segment!r}; choose from {', '.join(SEGMENTS)}"
        )
    return segments.filter(F.col("segment") == segment)


def compute_customer_kpis(segments: DataFrame) -> DataFrame:
    """Return one row with customer and VIP counts, VIP revenue and the mean of ``avg_ticket``."""
    is_vip = F.col("segment") == VIP
    vip_revenue = sum_or_zero(F.when(is_vip, F.col("revenue")))
    return segments.agg(
        F.count("*").alias("customers"),
        F.count_if(is_vip).alias("vip_customers"),
        vip_revenue.alias("vip_revenue"),
        F.avg("avg_ticket").alias("avg_ticket"),
        format_currency(vip_revenue).alias("vip_revenue_text"),
    )


def compute_segment_shares(segments: DataFrame) -> DataFrame:
    """Compute the customer count, share of all customers and revenue per segment."""
    totals = segments.groupBy("segment").agg(
        F.count("*").alias("customers"), sum_or_zero("revenue").alias("revenue")
    )
    # An unpartitioned window is safe here: there is only one row per segment.
    share = F.col("customers") / F.sum("customers").over(Window.partitionBy())
    return totals.select(
        "segment", "customers", share.alias("customer_share"), "revenue"
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Return size, revenue, mean ticket and mean purchases per segment, highest revenue first."""
    totals = segments.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.sum("revenue").alias("revenue"),
        F.avg("avg_ticket").alias("avg_ticket"),
        F.avg("purchase_count").alias("avg_purchases"),
    )
    return with_line_numbers(totals, [F.desc_nulls_first("revenue"), "segment"])


def count_customers_by_state(segments: DataFrame) -> DataFrame:
    """Count customers per state, largest first. State is free text, so cardinality is unbounded."""
    state_counts = (
        segments.filter(all_not_null("state"))
        .groupBy("state")
        .agg(F.count("*").alias("customers"))
    )
    ranked = rank_rows(state_counts, [F.desc("customers"), "state"], "line_no")
    return ranked.select(F.col("line_no").cast("int"), "state", "customers").orderBy(
        "line_no"
    )


def get_top_customers(segments: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top customers by revenue, sorted ascending for display in a bar chart."""
    top_customers = top_n_rows(segments, revenue_order(), limit)
    rank = F.col("line_no").cast("long").alias("revenue_rank")
    return top_customers.select(rank, *CUSTOMER_IDENTITY, "revenue").orderBy(
        F.asc_nulls_last("revenue"), "revenue_rank"
    )
