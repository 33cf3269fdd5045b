"""Streaming results match the reference SQL regardless of micro-batch boundaries and restarts."""

import os
import time
from pathlib import Path

import pytest

from tests.corner_shop import SAMPLE_SHOP_TABLES, make_sale
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    run_sql,
    stopped_at,
    values,
    write_lake,
)
from tillhouse.sources.schemas import COMPETITOR_PRICES, SALES
from tillhouse.streaming import prices, sales
from tillhouse.streaming.batches import Pace

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Maps each stream to the last table it writes in a micro-batch.
SINK_TABLES = {
    sales.stream_sales_upsert: "current_sales",
    sales.stream_hourly_sales: "hourly_sales",
    sales.stream_customer_segments: "customer_segments",
    sales.stream_quality_monitor: "delivery_checks",
    prices.stream_price_history: "price_history",
    prices.stream_price_alerts: "price_alerts",
    prices.stream_sales_vs_prices: "sales_vs_prices",
}


def test_sales_with_null_id_are_quarantined_exactly_once(
    spark, odd_lake, warehouse_dir
):
    with stopped_at("commit", "current_sales", after=1):
        sales.stream_sales_upsert(spark, odd_lake, warehouse_dir)
    sales.stream_sales_upsert(spark, odd_lake, warehouse_dir)
    all_sales_sql = "FROM shop_sales UNION ALL BY NAME FROM sales_arrivals"
    null_id_sales = run_sql(odd_lake, f"FROM ({all_sales_sql}) WHERE sale_id IS NULL")
    assert_same_rows(spark.table("quarantine.sales_without_id"), null_id_sales)


def test_alert_is_cleared_only_by_newer_price(spark, tmp_path, warehouse_dir):
    lake = write_lake(tmp_path / "lake", SAMPLE_SHOP_TABLES)

    def ingest_and_get_alerts(*price_rows) -> list[int]:
        add_parquet_file(lake, COMPETITOR_PRICES, price_rows)
        return sorted(
            values(prices.stream_price_alerts(spark, lake, warehouse_dir), "product_id")
        )

    assert ingest_and_get_alerts((70, "x", 19, "2025-01-02")) == [10, 70]
    assert ingest_and_get_alerts(
        (70, "x", 25, "2025-01-01"), (10, "y", 1000.01, "2025-01-01")
    ) == [70]


def test_late_file_is_processed_regardless_of_modification_time(
    spark, tmp_path, warehouse_dir
):
    lake = write_lake(tmp_path / "lake", SAMPLE_SHOP_TABLES)
    sales.stream_silver_sales(spark, lake, warehouse_dir)
    os.utime(
        add_parquet_file(lake, SALES, SAMPLE_SHOP_TABLES[SALES][:1]), (86_400, 86_400)
    )
    assert sales.stream_silver_sales(spark, lake, warehouse_dir).count() == 7


def test_stream_with_trigger_interval_runs_until_stopped(spark, threads, tmp_path):
    lake = write_lake(tmp_path, SAMPLE_SHOP_TABLES)
    future = threads.submit(
        sales.stream_hourly_sales, spark, lake, pace=Pace("1 second")
    )
    while not (spark.streams.active or future.done()):
        time.sleep(0.1)
    (query,) = spark.streams.active
    try:
        query.processAllAvailable()
        add_parquet_file(
            tmp_path / "landing", SALES, [make_sale(7, "2025-01-04 10:30")]
        ).rename(tmp_path / "shop_sales.parquet" / "later.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(values(future.result(), "sale_count")) == 7


def test_micro_batches_clean_up_scratch_folders(spark, odd_lake, warehouse_dir):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.iterdir())
    sales.stream_customer_segments(spark, odd_lake, warehouse_dir)
    assert set(scratch_dir.iterdir()) == paths_before
