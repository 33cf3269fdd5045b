"""The routine pipeline: load raw tables from the lake, build the marts and run quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import MONEY_TYPE
from tillhouse.functions.labels import DEFAULT_THRESHOLDS, SegmentThresholds
from tillhouse.operators.frames import with_label_columns, union_all
from tillhouse.operators.quality import quality_report
from tillhouse.plans import tables
from tillhouse.plans.incremental import SalesLoader
from tillhouse.plans.ingest import RawTables
from tillhouse.plans.models import SILVER_MODELS
from tillhouse.plans.refresh import build_layers
from tillhouse.plans.rules import rules_for
from tillhouse.sources.lake import Lake
from tillhouse.sources.warehouse import Warehouse


def run_routine(
    lake: Lake, warehouse: Warehouse, thresholds: SegmentThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run the `routine_run` pipeline once against the lake's current data."""
    loader = SalesLoader(lake, warehouse)
    raw_tables = RawTables(warehouse)
    raw_tables.load_from(lake)

    def load_incremental_sales() -> DataFrame:
        loader.initialize(raw_tables)
        return loader.catch_up()

    published = build_layers(
        raw_tables,
        warehouse,
        thresholds=thresholds,
        publishers={tables.SILVER_SALES: load_incremental_sales},
    )
    models = {spec.name: published[spec] for spec in (*SILVER_MODELS, *tables.MARTS)}
    checks_df = warehouse.publish(
        tables.ROUTINE_CHECKS, quality_report(models, rules_for(models))
    )
    failures_df = checks_df.groupBy(F.col("table_name").alias("model")).agg(
        F.sum("failures").alias("check_failures")
    )
    metrics_df = union_all(
        with_label_columns(_model_metrics(df), model=name)
        for name, df in models.items()
    )
    return metrics_df.join(failures_df, "model")


def _model_metrics(model_df: DataFrame) -> DataFrame:
    revenue, gap_pct = (
        F.col(name) if name in model_df.columns else F.lit(None)
        for name in ("revenue", "gap_vs_avg_pct")
    )
    return model_df.agg(
        F.count("*").alias("row_count"),
        F.sum(revenue).cast(MONEY_TYPE).alias("revenue"),
        F.avg(gap_pct).alias("avg_gap_pct"),
    )


def routine_run(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Reload raw tables, load sales incrementally, rebuild the other models and run quality checks.

    The first run creates silver sales, and every run applies any pending batches. The other models
    are rebuilt from the raw tables even if no batches are pending. Check failures don't stop the
    run; they are stored and counted in the result, which has one row per silver table and mart.
    """
    return run_routine(
        Lake(spark, lake_dir), Warehouse(spark, warehouse_dir), thresholds
    )
