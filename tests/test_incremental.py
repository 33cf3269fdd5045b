"""Tests for incremental loads: high-water mark filtering, failure recovery and idempotency."""

from datetime import date, timedelta

import pytest

from tests.corner_shop import SAMPLE_SHOP_TABLES, make_sale
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    make_source_df,
    count_rows_on_disk,
    stopped_at,
    to_tuples,
    values,
    write_lake,
    count_writes_per_table,
)
from tillhouse.operators import marts
from tillhouse.operators.incremental import incremental_upsert
from tillhouse.plans import (
    incremental,
    incremental_sql,
    scheduled,
    scheduled_sql,
    tables,
)
from tillhouse.plans.routine import routine_run
from tillhouse.sources.schemas import COMPETITOR_PRICES, SALES, SALES_ARRIVALS
from tillhouse.sources.warehouse import Warehouse

STORED, OFFERED = 1, 2

ARRIVALS = [
    (*make_sale(5, "2025-02-01 09:00:00"), 1),
    (*make_sale(7, "2025-01-04 10:00:00"), 1),
    (*make_sale(8, "2025-02-01 09:30:00", customer_id=2, price=9000), 4),
]


@pytest.fixture
def lake(tmp_path) -> str:
    return write_lake(
        tmp_path / "lake", {**SAMPLE_SHOP_TABLES, SALES_ARRIVALS: ARRIVALS}
    )


@pytest.mark.parametrize(
    ("lookback_hours", "by_the_mark"),
    [(0, [(2, STORED)]), (2, [(2, OFFERED), (4, OFFERED)])],
)
def test_upserts_only_rows_after_watermark_minus_lookback(
    spark, lookback_hours, by_the_mark
):
    def make_sales_df(quantity, sale_hours):
        rows = [
            make_sale(sale_id, hour and f"2025-01-01 {hour:02}", quantity=quantity)
            for sale_id, hour in sale_hours
        ]
        return make_source_df(spark, SALES, rows)

    target_df = make_sales_df(STORED, [(1, 10), (2, 11), (None, 10)])
    source_df = make_sales_df(
        OFFERED, [(1, 13), (1, 13), (2, 11), (4, 11), (5, 9), (6, None), (None, 12)]
    )
    lookback = timedelta(hours=lookback_hours)
    merged_df = incremental_upsert(target_df, source_df, "sale_id", "sold_at", lookback)
    common_rows = [(1, OFFERED), (1, OFFERED), (None, STORED), (None, OFFERED)]
    assert_same_rows(merged_df.select("sale_id", "quantity"), common_rows + by_the_mark)


@pytest.mark.parametrize("initial", [[], [make_sale(1, None), make_sale(2, None)]])
def test_loads_full_batch_when_watermark_is_missing(spark, tmp_path, initial):
    arrivals = [
        (*make_sale(1, None), 1),
        (*make_sale(3, None), 2),
        (*make_sale(2, "2025-01-01"), 2),
    ]
    lake = write_lake(tmp_path, {SALES: initial, SALES_ARRIVALS: arrivals})
    audit_df = incremental.incremental_load_audit(spark, lake)
    assert values(audit_df.orderBy("load_no"), "rows_taken") == [1, 2]
    assert_matches_sql(audit_df, lake, incremental_sql.LOAD_AUDIT)
    hourly_df = incremental.incremental_hourly_sales(spark, lake)
    assert_matches_sql(hourly_df, lake, incremental_sql.HOURLY_SALES_AFTER_LOADS)


def test_interrupted_load_leaves_table_intact_and_resumes_on_restart(
    spark, lake, warehouse_dir
):
    warehouse = Warehouse(spark, warehouse_dir)
    with stopped_at("commit", "silver_sales", after=1):
        incremental.incremental_sales_load(spark, lake, warehouse_dir)
    table_before = warehouse.table(tables.SILVER_SALES)
    assert sorted(values(table_before.read(), "sale_id")) == [1, 2, 3, 4, 5, 6]

    for _ in range(2):
        sales_df = incremental.incremental_sales_load(spark, lake, warehouse_dir)
    assert_matches_sql(sales_df, lake, incremental_sql.SALES_AFTER_LOADS)
    table_after = warehouse.table(tables.SILVER_SALES)
    assert (table_after.pointer.writes, table_after.notes["loads"]) == (3, [1, 4])
    assert table_after.pointer.folders[0] == table_before.pointer.folders[0]


def test_restart_refreshes_view_left_stale_by_last_load(spark, lake, warehouse_dir):
    with stopped_at("expose", "silver_sales", after=3):
        incremental.incremental_sales_load(spark, lake, warehouse_dir)
    assert spark.table("silver.silver_sales").count() == 6
    incremental.incremental_sales_load(spark, lake, warehouse_dir)
    assert_matches_sql(
        spark.table("silver.silver_sales"), lake, incremental_sql.SALES_AFTER_LOADS
    )


def test_out_of_order_batch_is_applied(spark, lake, warehouse_dir, caplog):
    incremental.incremental_sales_load(spark, lake, warehouse_dir)
    add_parquet_file(
        lake,
        SALES_ARRIVALS,
        [(*make_sale(9, "2025-03-01"), 2), (*make_sale(10, "2025-01-20"), 2)],
    )
    sales_df = incremental.incremental_sales_load(spark, lake, warehouse_dir)
    assert sorted(values(sales_df, "sale_id")) == [1, 2, 3, 4, 5, 6, 8, 9]
    assert "Load 2 came late" in caplog.text


def test_corrections_across_all_months_do_not_rewrite_history(
    spark, tmp_path, warehouse_dir
):
    history = [make_sale(n, f"2024-{n % 12 + 1:02}-05") for n in range(1200)]
    corrections = [(*make_sale(n, "2025-01-01", quantity=2), 1) for n in range(12)]
    lake = write_lake(tmp_path / "lake", {SALES: history, SALES_ARRIVALS: corrections})
    sales_df = incremental.incremental_sales_load(spark, lake, warehouse_dir)
    assert sum(values(sales_df, "quantity")) == 1212
    assert count_rows_on_disk(warehouse_dir) == len(history) + 2 * len(corrections)


def test_restatement_recovers_from_interruptions_and_is_idempotent(
    spark, lake, warehouse_dir
):
    redated_and_null_key_rows = [
        make_sale(1, "2024-01-08", 1, 10, 10, 900),
        *[make_sale(None, None)] * 2,
    ]
    add_parquet_file(
        lake, SALES_ARRIVALS, [(*row, 4) for row in redated_and_null_key_rows]
    )
    incremental.incremental_hourly_sales(spark, lake, warehouse_dir)
    for table_name in ("silver_sales", "hourly_sales"):
        with stopped_at("commit", table_name):
            incremental.sales_restatement(spark, lake, warehouse_dir)
    restated_df = incremental.sales_restatement(spark, lake, warehouse_dir)
    assert_same_rows(
        restated_df.filter("rows_before <> rows_after"),
        [
            (None, 0, 2, 0, 20, 0),
            (date(2024, 1, 7), 4, 3, 20_000, 10_000, 0),
            (date(2024, 1, 8), 0, 1, 0, 9000, 0),
            (date(2025, 1, 4), 1, 2, 20, 30, 1),
        ],
    )
    rebuilt_df = marts.hourly_sales(spark.table("silver.silver_sales"))
    assert_same_rows(spark.table("gold_sales.hourly_sales"), rebuilt_df)
    rows_written = count_rows_on_disk(f"{warehouse_dir}/silver")
    rerun_df = incremental.sales_restatement(spark, lake, warehouse_dir)
    assert rerun_df.filter("rows_before <> rows_after").isEmpty()
    assert count_rows_on_disk(f"{warehouse_dir}/silver") == rows_written


def test_routine_run_ingests_new_price_and_preserves_incremental_sales(
    spark, lake, warehouse_dir
):
    before = set(to_tuples(routine_run(spark, lake, warehouse_dir)))
    add_parquet_file(lake, COMPETITOR_PRICES, [(70, "x", 19, "2025-02-02")])
    after = set(to_tuples(routine_run(spark, lake, warehouse_dir)))
    changed = {row[:2] for row in after - before}
    assert changed == {("silver_competitor_prices", 12), ("price_competitiveness", 7)}
    assert 8 in values(spark.table("silver.silver_sales"), "sale_id")
    assert count_writes_per_table(warehouse_dir)["silver.silver_sales"] == 3
    assert all(
        "/raw/" in file for file in spark.table("bronze.bronze_sales").inputFiles()
    )


def test_hourly_mart_backfills_missed_load(spark, lake, warehouse_dir):
    with stopped_at("commit", "hourly_sales", after=1):
        incremental.incremental_hourly_sales(spark, lake, warehouse_dir)
    sales_table = Warehouse(spark, warehouse_dir).table(tables.SILVER_SALES)
    assert sorted(sales_table.notes["changed"]) == ["2024-02-06", "2025-02-01"]
    hourly_df = incremental.incremental_hourly_sales(spark, lake, warehouse_dir)
    assert_matches_sql(hourly_df, lake, incremental_sql.HOURLY_SALES_AFTER_LOADS)


def test_scheduled_job_recovers_from_interruption_at_each_step(
    spark, tmp_path, warehouse_dir
):
    lake = write_lake(tmp_path / "lake", SAMPLE_SHOP_TABLES)
    warehouse = Warehouse(spark, warehouse_dir)
    assert values(
        scheduled.process_deliveries(spark, lake, warehouse_dir), "run_no"
    ) == [0]

    add_parquet_file(lake, SALES_ARRIVALS, ARRIVALS[2:])
    with stopped_at("stage", "price_competitiveness"):
        scheduled.process_deliveries(spark, lake, warehouse_dir)
    assert [warehouse.table(mart).pointer.writes for mart in tables.MARTS] == [1, 1, 1]
    with stopped_at("commit", "run_log"):
        scheduled.process_deliveries(spark, lake, warehouse_dir)

    for _ in range(2):
        run_log_df = scheduled.process_deliveries(spark, lake, warehouse_dir)
    assert_matches_sql(run_log_df, lake, scheduled_sql.RUN_LOG)
    assert values(run_log_df, "vip_customers") == [1, 2]
    checks_df = warehouse.read(tables.MART_CHECKS)
    assert_same_rows(checks_df.groupBy("run_no").count(), [(0, 38), (1, 38)])
    assert "fail" in values(checks_df, "status")
