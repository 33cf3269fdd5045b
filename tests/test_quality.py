"""Tests that data quality checks detect and count injected errors with the configured severity."""

from collections import Counter

import pytest

from tests.corner_shop import SAMPLE_SHOP_TABLES, CREATED_AT, make_sale
from tests.support import (
    assert_same_rows,
    at,
    make_source_df,
    count_shuffled_rows,
    to_tuples,
    values,
    count_writes_per_table,
)
from tillhouse.operators.frames import create_local_df
from tillhouse.operators.layers import silver_products, silver_sales
from tillhouse.operators.quality import (
    RELATIONSHIPS,
    UNIQUE,
    ChecksFailedError,
    Rule,
    quality_report,
    raise_on_failure,
    find_orphan_ids,
)
from tillhouse.operators.sales_checks import reconcile_revenue
from tillhouse.plans import quality, rules
from tillhouse.plans.models import Models
from tillhouse.sources.schemas import CUSTOMERS, PRODUCTS, SALES


def run_quality_report(spark, sales_rows):
    dfs_by_table = {
        "silver_sales": silver_sales(make_source_df(spark, SALES, sales_rows)),
        "silver_customers": make_source_df(
            spark, CUSTOMERS, SAMPLE_SHOP_TABLES[CUSTOMERS]
        ),
        "silver_products": silver_products(
            make_source_df(spark, PRODUCTS, SAMPLE_SHOP_TABLES[PRODUCTS][:1])
        ),
    }
    return quality_report(dfs_by_table, rules.rules_for(dfs_by_table))


def test_counts_nulls_and_orphans_by_row_and_other_failures_by_distinct_value(spark):
    invalid_rows = [
        *[make_sale(None, CREATED_AT)] * 2,
        *[make_sale(1, CREATED_AT)] * 3,
        *((sale_id, CREATED_AT, 1, 10, "phone", 1, 10) for sale_id in (2, 3)),
        *(make_sale(sale_id, CREATED_AT, product_id=99) for sale_id in (4, 5)),
        make_sale(6, CREATED_AT, customer_id=99),
    ]
    report_df = run_quality_report(spark, invalid_rows)
    assert_same_rows(
        report_df.filter("status <> 'pass'").drop("table_name"),
        [
            ("sale_id", "not_null", 2, "fail"),
            ("sale_id", "unique", 1, "fail"),
            ("channel", "accepted_values", 1, "fail"),
            ("product_id", "relationships", 2, "warn"),
            ("customer_id", "relationships", 1, "fail"),
        ],
    )
    with pytest.raises(ChecksFailedError, match="4 of the checks"):
        raise_on_failure(report_df)


def test_key_checks_are_exact_without_full_shuffle(large):
    duplicate_ids = [-(2**63), -17, -16, -1, 0, 15, 16, 2**63 - 1]
    sales_rows = [(sale_id, 1) for sale_id in range(-2500, 2500)]
    sales_rows += [
        (sale_id, customer_id)
        for sale_id in (*duplicate_ids, None)
        for customer_id in (2, -1, None)
    ]
    dfs_by_table = {
        "sales": create_local_df(large, sales_rows, "sale_id long, customer_id long"),
        "customers": create_local_df(
            large, [(1,), (3,), (3,), (None,)], "customer_id long"
        ),
    }
    key_rules = [
        Rule("sales", "sale_id", UNIQUE),
        Rule("sales", "customer_id", RELATIONSHIPS, parent="customers"),
        Rule("customers", "customer_id", UNIQUE),
    ]
    report_df = quality_report(dfs_by_table, key_rules).select(
        "table_name", "check_name", "failures"
    )
    assert count_shuffled_rows(report_df) < len(sales_rows) / 10
    assert_same_rows(
        report_df,
        [("sales", UNIQUE, 8), ("sales", RELATIONSHIPS, 18), ("customers", UNIQUE, 1)],
    )


def test_finds_orphan_ids_in_small_batch_against_large_parent(spark):
    child_df = spark.range(-2, 3)
    parent_df = spark.range(2_000_000)
    assert_same_rows(find_orphan_ids(child_df, "id", parent_df), [(-2, 1), (-1, 1)])


def test_warning_does_not_raise(spark):
    report_df = run_quality_report(spark, [make_sale(1, CREATED_AT, product_id=99)])
    assert set(values(report_df, "status")) == {"pass", "warn"}
    raise_on_failure(report_df)


def test_all_declared_checks_run_without_modifying_tables(
    spark, corner_lake, corner_warehouse
):
    writes_before = count_writes_per_table(corner_warehouse)
    report_df = quality.quality_report(spark, corner_lake, corner_warehouse)
    check_counts = Counter(values(report_df, "check_name"))
    assert check_counts == {
        "not_null": 108,
        "unique": 11,
        "accepted_values": 7,
        "relationships": 3,
    }
    assert count_writes_per_table(corner_warehouse) == writes_before


@pytest.mark.parametrize(
    ("as_of", "status"),
    [
        ("2025-01-04 09:00:00", "pass"),
        ("2025-01-04 16:00:00", "pass"),
        ("2025-01-04 16:00:00.000001", "warn"),
        ("2025-01-05 10:00:00", "warn"),
        ("2025-01-05 10:00:01", "error"),
    ],
)
def test_source_is_stale_only_beyond_freshness_threshold(
    spark, corner_lake, as_of, status
):
    freshness_df = quality.source_freshness(spark, corner_lake, at(as_of))
    assert values(freshness_df.filter("table_name = 'shop_sales'"), "status") == [
        status
    ]


def test_quarantine_rerun_overwrites_accepted_and_rejected_sales(
    spark, corner_lake, warehouse_dir
):
    for _ in range(2):
        quality.sales_quarantine(spark, corner_lake, warehouse_dir)
    assert sorted(values(spark.table("silver.accepted_sales"), "status")) == [
        "pass"
    ] * 4 + ["warn"]
    rejected_df = spark.table("quarantine.rejected_sales")
    assert to_tuples(rejected_df.select("sale_id", "reasons")) == [
        (6, "unknown_customer")
    ]


def test_reconciliation_reports_missing_mart_revenue_as_unexplained(spark, corner_lake):
    models = Models(spark, corner_lake)
    stale_marts = {"hourly_sales": models.hourly.filter("sale_year < 2025")}
    silver_dfs = models.sales, models.customers, models.products, models.prices
    assert values(reconcile_revenue(*silver_dfs, stale_marts), "unexplained") == [-20]
