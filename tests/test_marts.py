"""Tests for the marts and their dashboards against hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from tests.corner_shop import SAMPLE_SHOP_TABLES, CREATED_AT, make_sale
from tests.support import (
    LOW_BROADCAST_THRESHOLD_CONF,
    assert_same_rows,
    make_source_df,
    count_shuffled_rows,
    new_session_with_conf,
    to_tuples,
    values,
)
from tillhouse.operators import marts
from tillhouse.operators.layers import silver_sales
from tillhouse.plans import dashboards, layers, reports
from tillhouse.sources.schemas import COMPETITOR_PRICES, CUSTOMERS, SALES


@pytest.fixture
def published(spark, empty_lake, corner_warehouse) -> tuple:
    """Return job arguments with an empty lake, so results must come from materialized models."""
    return spark, empty_lake, corner_warehouse


def test_hourly_sales_are_sorted_by_date_descending(published):
    mart_df = layers.hourly_sales(*published)
    assert to_tuples(
        mart_df.select("weekday_name", "sale_hour", "revenue", "unique_customers")
    ) == [
        ("Sabado", 10, 20, 1),
        ("Terca", 10, Decimal("4999.99"), 1),
        ("Domingo", 0, 15000, 2),
        ("Domingo", 1, 2500, 1),
        ("Domingo", 23, 2500, 1),
    ]


def test_customers_are_sorted_by_rank_with_ties_broken_by_id(published):
    mart_df = layers.customer_segments(*published)
    assert to_tuples(
        mart_df.select("revenue_rank", "customer_id", "state", "segment")
    ) == [
        (1, 1, "SP", "VIP"),
        (2, 2, "RJ", "TOP_TIER"),
        (3, 3, "SP", "TOP_TIER"),
        (4, 4, "MG", "REGULAR"),
        (5, 9, None, "REGULAR"),
    ]


def test_products_are_sorted_by_price_gap_with_nulls_first(published):
    mart_df = layers.price_competitiveness(*published)
    assert to_tuples(
        mart_df.select("product_id", "price_position", "gap_vs_avg_pct", "units")
    ) == [
        (60, "MAIS_CARO_QUE_TODOS", None, 0),
        (20, "ACIMA_DA_MEDIA", approx(100 / 9), 5),
        (10, "MAIS_CARO_QUE_TODOS", approx(50.01 / 9.5), 10),
        (50, "NA_MEDIA", 0, 0),
        (40, "MAIS_BARATO_QUE_TODOS", approx(-16.665), 0),
        (30, "ABAIXO_DA_MEDIA", approx(-100 / 6), 10),
    ]


def test_duplicate_customer_doubles_revenue_but_not_purchase_count(spark):
    sales_df = silver_sales(
        make_source_df(
            spark,
            SALES,
            [make_sale(1, CREATED_AT, price=30), make_sale(2, CREATED_AT, price=10)],
        )
    )
    customers_df = make_source_df(
        spark, CUSTOMERS, SAMPLE_SHOP_TABLES[CUSTOMERS][:1] * 2
    )
    revenue_df = marts.customer_revenue(sales_df, customers_df)
    assert to_tuples(revenue_df.select("revenue", "purchase_count", "avg_ticket")) == [
        (80, 2, 20)
    ]


def test_purchase_count_is_exact_without_full_shuffle(spark):
    session = new_session_with_conf(spark, LOW_BROADCAST_THRESHOLD_CONF)
    unique_keys = [(sale_id, 1) for sale_id in range(5000)]
    duplicate_keys = [
        (7, 1),
        (7, 2),
        (99, 1),
        (99, 1),
        (300, None),
        (300, None),
        (None, 3),
        (None, 3),
    ]
    rows = [
        make_sale(sale_id, CREATED_AT, customer_id=customer_id, price=10)
        for sale_id, customer_id in unique_keys + duplicate_keys
    ]
    sales_df = silver_sales(make_source_df(session, SALES, rows))
    customers_df = make_source_df(session, CUSTOMERS, [])
    revenue_df = marts.customer_revenue(sales_df, customers_df)
    assert_same_rows(
        revenue_df.select("customer_id", "revenue", "purchase_count", "avg_ticket"),
        [(1, 50_030, 5000, 10), (2, 10, 1, 10), (3, 20, 0, 10), (None, 20, 1, 10)],
    )
    assert count_shuffled_rows(revenue_df) < len(rows) / 10


def test_competitor_count_avoids_shuffle_by_competitor(spark):
    rows = [
        (product_id, f"shop {n}", 10, CREATED_AT)
        for product_id in range(50)
        for n in range(20)
    ]
    prices_df = make_source_df(
        new_session_with_conf(spark, LOW_BROADCAST_THRESHOLD_CONF),
        COMPETITOR_PRICES,
        rows,
    )
    stats_df = marts.price_statistics(prices_df)
    assert count_shuffled_rows(stats_df) < len(rows) / 10
    assert values(stats_df, "competitor_count") == [20] * 50


def test_month_filter_spans_years(published):
    dashboard_df = dashboards.sales_dashboard(*published)
    assert_same_rows(
        dashboard_df.select(
            "month_label", "revenue_text", "sale_count", "peak_hour_customers"
        ),
        [
            ("Todos os meses", "R$ 25.019,99", 6, 4),
            ("Jan", "R$ 20.020,00", 5, 3),
            ("Fev", "R$ 4.999,99", 1, 1),
        ],
    )
    january_df = dashboards.daily_revenue(*published, month=1)
    assert to_tuples(january_df) == [(date(2024, 1, 7), 20000), (date(2025, 1, 4), 20)]


def test_week_starts_on_monday(published):
    weekday_df = dashboards.weekday_revenue(*published).filter("sale_month = 0")
    assert values(weekday_df, "weekday_name") == ["Terca", "Sabado", "Domingo"]


def test_top_customers_respects_limit_on_ties_and_sorts_ascending(published):
    assert values(dashboards.top_customers(*published, count=2), "customer_id") == [
        2,
        1,
    ]


def test_customers_by_state_excludes_unknown_customers(published):
    states_df = dashboards.customers_by_state(*published)
    assert to_tuples(states_df) == [(1, "SP", 2), (2, "MG", 1), (3, "RJ", 1)]


@pytest.mark.parametrize(
    ("segment", "ranks"), [("REGULAR", [4, 5]), ("all", [1, 2, 3, 4, 5])]
)
def test_segment_filter_preserves_global_ranks(published, segment, ranks):
    customers_df = dashboards.segment_customer_list(*published, segment=segment)
    assert sorted(values(customers_df, "revenue_rank")) == ranks


def test_unknown_segment_is_rejected(published):
    with pytest.raises(ValueError, match="GOLD"):
        dashboards.segment_customer_list(*published, segment="GOLD")


@pytest.mark.parametrize(
    ("chosen", "products"), [([], 6), (["Sala", "Jardim"], 3), (["Bar"], 0)]
)
def test_category_filter_accepts_any_list(published, chosen, products):
    dashboard_df = dashboards.pricing_dashboard(*published, categories=chosen)
    assert values(dashboard_df.filter("scope = 'all'"), "products") == [products]


def test_null_price_gap_sorts_last_in_dashboards_and_first_in_report(published):
    assert values(dashboards.price_alerts(*published), "product_id") == [10, 60]
    assert values(dashboards.category_price_gap(*published), "category")[::2] == [
        "Sala",
        "Jardim",
    ]
    assert values(reports.critical_products(*published), "product_id") == [60, 10]
