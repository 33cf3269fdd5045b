"""Tests that query plans scale to large tables."""

import re
from collections import Counter

import pytest

from tillhouse.plans import (
    customers,
    dashboards,
    layers,
    market,
    quality,
    reports,
    sales,
)
from tillhouse.sources.schemas import CUSTOMERS


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (dashboards.daily_revenue, {"sold_at", "quantity", "unit_price"}),
        (dashboards.sales_by_hour, {"sold_at", "sale_id"}),
        (layers.product_sales, {"product_id", "quantity", "unit_price"}),
        (sales.unique_customers_rollup, {"sold_at", "customer_id"}),
    ],
)
def test_job_prunes_unused_columns(spark, small_lake, plan_of, job, columns):
    assert get_scanned_columns(plan_of(job(spark, small_lake))) == columns


def test_price_alerts_do_not_scan_sales(spark, small_lake, plan_of):
    assert "quantity" not in get_scanned_columns(
        plan_of(dashboards.price_alerts(spark, small_lake))
    )


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        (customers.vip_customers_at_risk, "LessThan(sold_at"),
        (market.competitor_price_moves, "GreaterThan(competitor_price"),
        (quality.check_not_null, "IsNull(sale_id)"),
    ],
)
def test_predicate_is_pushed_down_to_scan(spark, small_lake, plan_of, job, condition):
    assert condition in "".join(
        re.findall(r"PushedFilters: .*", plan_of(job(spark, small_lake)))
    )


@pytest.mark.parametrize(
    "job",
    [
        layers.join_sales_customers,
        layers.customer_revenue,
        dashboards.segment_customer_list,
        dashboards.price_volume_points,
        reports.daily_sales_summary,
        quality.check_relationships,
        market.sales_vs_market_price,
        market.competitor_price_outliers,
        sales.sales_cube,
        customers.cohort_retention,
    ],
)
def test_large_tables_avoid_broadcast_cross_join_single_partition_and_udfs(
    large, odd_lake, plan_of, job
):
    plan = plan_of(job(large, odd_lake))
    assert not re.search("Broadcast|Cartesian|SinglePartition|EvalPython", plan)


def test_quality_report_scans_each_table_at_most_twice(
    spark, corner_lake, corner_warehouse
):
    query_execution = quality.quality_report(
        spark, corner_lake, corner_warehouse
    )._jdf.queryExecution()
    scans = re.findall(
        r"Relation \[(.*)\] parquet", query_execution.optimizedPlan().toString()
    )
    scan_counts = Counter(re.sub(r"#\d+L?", "", columns) for columns in scans)
    # Raw and silver customers have the same columns, so their scans are counted together.
    assert scan_counts.pop(",".join(CUSTOMERS.columns)) == 4
    assert len(scan_counts) == 9 and max(scan_counts.values()) == 2
