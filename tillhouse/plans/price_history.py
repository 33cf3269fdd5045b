"""Jobs that maintain an SCD Type 2 price history per product and competitor."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import timestamp_ntz_literal
from tillhouse.operators import history
from tillhouse.plans import defaults, tables
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import COMPETITOR_PRICES
from tillhouse.sources.warehouse import StoredTable, Warehouse


def take_snapshot(table: StoredTable, prices: DataFrame, run_at: datetime) -> None:
    """Merge the latest prices collected before `run_at` into the stored history.

    Only new and newly closed versions are written. A run at or before the last stored run time is
    a no-op, so an interrupted series of runs can safely be rerun from the start.
    """
    if table.exists and run_at <= datetime.fromisoformat(table.notes["run_at"]):
        return
    observations = history.filter_valid_observations(prices).filter(
        F.col("collected_at") < timestamp_ntz_literal(run_at)
    )
    versions = history.apply_scd2_snapshot(
        table.read().filter(F.isnull("valid_to")) if table.exists else None,
        history.get_latest_prices(observations),
        keys=history.LISTING_KEY,
        check_columns=["competitor_price"],
        run_at=run_at,
    )
    is_closed = F.isnotnull("valid_to")
    is_new = F.col("valid_from") == timestamp_ntz_literal(run_at)
    table.append(
        versions.filter(is_closed | is_new),
        replacing=is_closed,
        run_at=run_at.isoformat(),
    )


def price_history_snapshot(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_at: Sequence[datetime] = defaults.SNAPSHOT_TIMES,
) -> DataFrame:
    """Snapshot the competitor prices at each run time, and return the stored history.

    Each run takes every competitor's latest price before the run time and inserts a new version if
    the price changed. The history records the prices known as of each run.
    """
    table = Warehouse(spark, warehouse_dir).resume(tables.PRICE_HISTORY)
    prices = Lake(spark, lake_dir).read(COMPETITOR_PRICES)
    for snapshot_time in sorted(run_at):
        take_snapshot(table, prices, snapshot_time)
    return table.read()


def price_history_backfill(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the price history as if a snapshot had run at the end of every day.

    This recovers changes that occurred before the first snapshot or between snapshots.
    """
    versions = history.build_daily_price_versions(
        Lake(spark, lake_dir).read(COMPETITOR_PRICES)
    )
    return Warehouse(spark, warehouse_dir).publish(tables.DAILY_PRICE_HISTORY, versions)


def competitor_prices_as_of(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = defaults.YEAR_START,
) -> DataFrame:
    """Return point-in-time competitor prices from the daily price history.

    Useful for reviewing past pricing decisions. Returns one row per product and competitor, priced
    at the last midnight at or before `as_of`. Without a warehouse, the history is built first.
    """
    if warehouse_dir:
        versions = Warehouse(spark, warehouse_dir).read(tables.DAILY_PRICE_HISTORY)
    else:
        versions = price_history_backfill(spark, lake_dir)
    return history.get_versions_as_of(versions, as_of)
