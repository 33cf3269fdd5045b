"""Tests for SCD Type 2 price history snapshots and point-in-time market prices for sales."""

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_source_df,
    stopped_at,
    values,
)
from tillhouse.operators.market_timeline import sales_vs_market_price
from tillhouse.plans import market_sql, price_history, price_history_sql, tables
from tillhouse.plans.models import Models
from tillhouse.sources.schemas import COMPETITOR_PRICES
from tillhouse.sources.warehouse import Warehouse


def day(day_of_month: int):
    return at(f"2025-01-{day_of_month:02}")


def test_snapshot_creates_version_only_when_price_changes(spark):
    table = Warehouse(spark).table(tables.PRICE_HISTORY)
    prices_by_run_day = {
        2: [100],
        3: [100],
        4: [80, 90, None],
        5: [],
        6: [100],
        7: [None],
        8: [None],
    }
    for run_day, prices in prices_by_run_day.items():
        prices_df = make_source_df(
            spark,
            COMPETITOR_PRICES,
            [(1, "x", price, day(run_day - 1)) for price in prices],
        )
        price_history.take_snapshot(table, prices_df, day(run_day))
    assert_same_rows(
        table.read().select(
            "competitor_price", "collected_at", "valid_from", "valid_to"
        ),
        [
            (100, day(1), day(2), day(4)),
            (90, day(3), day(4), day(6)),
            (100, day(5), day(6), day(7)),
            (None, day(6), day(7), None),
        ],
    )
    assert len(set(values(table.read(), "version_id"))) == 4


def test_interrupted_snapshots_can_be_rerun_from_start(spark, odd_lake, warehouse_dir):
    with stopped_at("commit", "price_history", after=2):
        price_history.price_history_snapshot(spark, odd_lake, warehouse_dir)
    assert max(values(spark.table("snapshots.price_history"), "valid_from")) == day(1)
    history_df = price_history.price_history_snapshot(spark, odd_lake, warehouse_dir)
    assert_matches_sql(history_df, odd_lake, price_history_sql.QUARTERLY_PRICE_HISTORY)


def test_market_prices_match_sql_when_competitors_need_multiple_passes(
    either_size, odd_lake
):
    models = Models(either_size, odd_lake)
    comparison_df = sales_vs_market_price(models.sales, models.prices, feeds_per_pass=2)
    assert_matches_sql(comparison_df, odd_lake, market_sql.SALES_VS_MARKET_PRICE)
