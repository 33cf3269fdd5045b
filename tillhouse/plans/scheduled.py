"""Scheduled job that loads each sales delivery, then rebuilds and validates the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.labels import DEFAULT_THRESHOLDS, VIP, SegmentThresholds
from tillhouse.operators.frames import with_label_columns, create_local_df
from tillhouse.operators.quality import quality_report
from tillhouse.plans import tables
from tillhouse.plans.incremental import SalesLoader
from tillhouse.plans.models import build_silver, publish_marts
from tillhouse.plans.rules import rules_for
from tillhouse.sources.lake import Lake
from tillhouse.sources.warehouse import Warehouse

_FULL_REFRESH_TABLES = (
    tables.SILVER_CUSTOMERS,
    tables.SILVER_PRODUCTS,
    tables.SILVER_PRICES,
)


class DeliveryRunner:
    """Processes sales deliveries and records completed runs in the run log.

    Run 0 is the initial full load of sales; each later run loads one delivery.

    All progress is read from the warehouse. If the sales table is ahead of the log, a run was
    interrupted, and it is completed before the next one starts. The other silver tables are
    fully refreshed once, before this job first publishes the marts.
    """

    def __init__(
        self,
        lake: Lake,
        warehouse: Warehouse,
        thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
    ):
        self.lake = lake
        self.warehouse = warehouse
        self.thresholds = thresholds
        self.loader = SalesLoader(lake, warehouse)
        self.log = warehouse.resume(tables.RUN_LOG)
        self._silver_is_reloaded = False

    def catch_up(self) -> DataFrame:
        """Complete all pending runs and return the run log."""
        self.store_pending()
        self.finish_run()
        return self.log.read().orderBy("run_no")

    def store_pending(self) -> None:
        """Process pending runs, stopping once the last run's sales are loaded."""
        self.loader.initialize()
        for load_no in self.loader.pending():
            self.finish_run()
            self.loader.apply(load_no)

    def finish_run(self) -> None:
        """Publish and validate the marts, then log the run. No-op if it is already logged."""
        warehouse = self.warehouse
        sales = self.loader.table
        run_no = self.log.pointer.writes
        if self.log.notes.get("sales_writes") == sales.pointer.writes:
            return
        if not self._silver_is_reloaded:
            warehouse.publish_together(
                {s: build_silver(s, self.lake) for s in _FULL_REFRESH_TABLES}
            )
            self._silver_is_reloaded = True
        marts = publish_marts(warehouse, warehouse.read, self.thresholds)

        # Failed quality checks are recorded for manual follow-up; they never block a delivery.
        mart_dfs = {spec.name: df for spec, df in zip(tables.MARTS, marts, strict=True)}
        checks_df = with_label_columns(
            quality_report(mart_dfs, rules_for(mart_dfs)), run_no=run_no
        )
        run_key_df = create_local_df(warehouse.spark, [(run_no,)], "run_no int")
        warehouse.table(tables.MART_CHECKS).append(checks_df, replacing=run_key_df)
        log_entry_df = with_label_columns(
            _run_totals(sales.read(), *marts), run_no=run_no
        )
        self.log.append(log_entry_df, sales_writes=sales.pointer.writes)


def _run_totals(
    sales_df: DataFrame,
    hourly_df: DataFrame,
    segments_df: DataFrame,
    pricing_df: DataFrame,
) -> DataFrame:
    return hourly_df.agg(
        sales_df.agg(F.count("*")).scalar().alias("sales_rows"),
        F.count("*").alias("hourly_rows"),
        F.sum("revenue").alias("revenue"),
        segments_df.agg(F.count_if(F.col("segment") == VIP))
        .scalar()
        .alias("vip_customers"),
        pricing_df.agg(F.sum("revenue")).scalar().alias("pricing_revenue"),
    )


def process_deliveries(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Process pending deliveries and return the full run log."""
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return DeliveryRunner(lake, warehouse, thresholds).catch_up()


def scheduled_run_with_restart(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Simulate a failure before the last run publishes its marts, restart, and return the log."""
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    DeliveryRunner(lake, warehouse).store_pending()
    return DeliveryRunner(lake, warehouse).catch_up()
