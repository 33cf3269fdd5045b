"""Tests for the warehouse output of the daily report and the pricing export."""

from datetime import date

import pyarrow.parquet as pq

from tests.support import assert_same_rows, new_session_with_conf, stopped_at, values
from tillhouse.plans import reports, tables
from tillhouse.sources.warehouse import Warehouse

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (6, 7, 8))


def test_daily_report_write_is_idempotent_and_atomic(
    spark, empty_lake, corner_warehouse
):
    for report_date in (MONDAY, TUESDAY, MONDAY):
        report_df = reports.daily_report(
            spark, empty_lake, corner_warehouse, report_date
        )
    assert report_df.count() == 3 + 3 + 5 + 2
    warehouse = Warehouse(spark, corner_warehouse)
    unpublished_spec = tables.daily_report_spec(WEDNESDAY)
    for step in ("stage", "commit"):
        with stopped_at(step, unpublished_spec.name):
            reports.daily_report(spark, empty_lake, corner_warehouse, WEDNESDAY)
        assert not warehouse.table(unpublished_spec).exists
        assert not spark.catalog.tableExists(str(unpublished_spec))

    sections = (
        "recent_sales_days",
        "segment_summary",
        "position_summary",
        "critical_products",
    )
    for day in (MONDAY, TUESDAY):
        counts_df = (
            spark.table(str(tables.daily_report_spec(day)))
            .groupBy("report_date", "section")
            .count()
        )
        assert_same_rows(counts_df, list(zip([day] * 4, sections, (3, 3, 5, 2))))


def test_pricing_export_is_sorted_by_gap_descending_across_files(spark, corner_lake):
    no_aqe_session = new_session_with_conf(
        spark, {"spark.sql.adaptive.enabled": "false"}
    )
    files = sorted(
        reports.formatted_pricing_export(no_aqe_session, corner_lake).inputFiles()
    )
    gaps = [gap for file in files for gap in values(pq.read_table(file), "gap_text")]
    assert len(files) > 1
    assert gaps == [None, "+11.1%", "+5.3%", "0.0%", "-16.7%", "-16.7%"]
