"""Tests for full and partial layer refreshes, and warehouse state after a model fails."""

import pytest

from tests.support import assert_same_rows, stopped_at, count_writes_per_table
from tillhouse.functions.labels import SegmentThresholds
from tillhouse.plans.refresh import BuildError, refresh_gold_only, refresh_layers
from tillhouse.sources.warehouse import MissingTableError


def get_rebuilt_tables(warehouse_dir) -> set[str]:
    return {
        name
        for name, writes in count_writes_per_table(warehouse_dir).items()
        if writes > 1
    }


def test_gold_is_rebuilt_from_materialized_silver_only(
    spark, corner_lake, tmp_path, warehouse_dir
):
    refresh_layers(spark, corner_lake, warehouse_dir)
    thresholds = SegmentThresholds(vip=10_001, top_tier=20)
    changes_df = refresh_gold_only(
        spark, str(tmp_path / "no lake"), warehouse_dir, thresholds
    )
    assert_same_rows(
        changes_df.drop("revenue"),
        [
            ("VIP", "TOP_TIER", 1),
            ("TOP_TIER", "TOP_TIER", 2),
            ("REGULAR", "TOP_TIER", 2),
        ],
    )
    assert get_rebuilt_tables(warehouse_dir) == {
        "gold_sales.hourly_sales",
        "gold_cs.customer_segments",
        "gold_pricing.price_competitiveness",
    }


def test_gold_refresh_reports_missing_silver_table(spark, corner_lake, warehouse_dir):
    with pytest.raises(BuildError, match="silver.silver_sales has not been built"):
        refresh_layers(spark, corner_lake, warehouse_dir, layers=["gold"])
    with pytest.raises(
        MissingTableError, match="silver.silver_sales has not been built"
    ):
        refresh_gold_only(spark, corner_lake, warehouse_dir)


def test_failed_model_blocks_only_downstream_models(spark, corner_lake, warehouse_dir):
    refresh_layers(spark, corner_lake, warehouse_dir)
    with stopped_at("stage", "silver_customers"):
        refresh_layers(spark, corner_lake, warehouse_dir)
    assert get_rebuilt_tables(warehouse_dir) == {
        "silver.silver_sales",
        "silver.silver_products",
        "silver.silver_competitor_prices",
        "gold_sales.hourly_sales",
        "gold_pricing.price_competitiveness",
    }
    assert spark.table("silver.silver_customers").count() == 5
    assert spark.table("gold_cs.customer_segments").count() == 5


def test_unknown_layer_is_rejected(spark, corner_lake):
    with pytest.raises(ValueError, match="platinum"):
        refresh_layers(spark, corner_lake, layers=["platinum"])
