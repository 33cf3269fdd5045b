"""Jobs that incrementally update silver sales and the hourly mart from numbered loads.

Each load commits its rows and its checkpoint atomically, so an interrupted job is safe to
restart: the previous table version is intact and the job resumes at the first unfinished load.
A load is applied only once, so it must be complete when it lands in the lake.
"""

import logging
from collections.abc import Collection
from dataclasses import asdict, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import marts
from tillhouse.operators.bitmaps import bitmap_semi_join
from tillhouse.operators.incremental import (
    NO_LOOKBACK,
    filter_after_high_water_mark,
    audit_loads,
)
from tillhouse.operators.layers import silver_sales
from tillhouse.operators.restatement import find_missed_rows, restated_days
from tillhouse.plans import tables
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import SALES, SALES_ARRIVALS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import TableManifest, Warehouse

log = logging.getLogger(__name__)

_UNDATED = "undated"


class SalesLoader:
    """Loads the silver sales table: an initial full load, then one incremental load at a time.

    The table's notes record the applied load numbers (``loads``), a lower bound on the latest sale
    date (``reached``), and the last version that modified each date (``changed``), for versions
    after ``tracked_from``.
    """

    def __init__(
        self, lake: Lake, warehouse: Warehouse, lookback: timedelta = NO_LOOKBACK
    ):
        self.lake = lake
        self.table = warehouse.resume(tables.SILVER_SALES)
        self.lookback = lookback
        self.arrivals = silver_sales(lake.read(SALES_ARRIVALS), "load_no")

    @property
    def applied(self) -> list[int]:
        return self.table.notes.get("loads", [])

    def pending(self) -> list[int]:
        """Return the sorted numbers of all unapplied loads, including late-arriving ones."""
        load_numbers = self.arrivals.select("load_no").filter(
            ~F.col("load_no").isin(self.applied)
        )
        return sorted(load_no for (load_no,) in load_numbers.distinct().collect())

    def initialize(self, source: Lake | None = None) -> None:
        """Run the initial full load from the lake or another `source`, unless the table exists."""
        if not self.table.exists:
            self.table.replace(silver_sales((source or self.lake).read(SALES)))

    def catch_up(self) -> DataFrame:
        """Apply all pending loads and return the table."""
        for load_no in self.pending():
            self.apply(load_no)
        return self.table.read()

    def apply(self, load_no: int) -> None:
        """Upsert the rows of a load that pass the high-water mark filter, keyed by sale ID."""
        if load_no < max(self.applied, default=load_no):
            log.warning(
                "Load %d came late; sales_restatement finds what the mark drops",
                load_no,
            )
        recent_sales = self.table.read()
        if checkpoint_date := self.table.notes.get("reached"):
            cutoff = date.fromisoformat(checkpoint_date)
            recent_sales = recent_sales.filter(
                _partition_year_month() >= cutoff.year * 100 + cutoff.month
            )
            recent_sales = recent_sales.filter(F.col("sale_date") >= cutoff)
        batch = self.arrivals.filter(F.col("load_no") == load_no).drop("load_no")
        self._upsert(
            filter_after_high_water_mark(batch, recent_sales, "sold_at", self.lookback),
            [load_no],
        )

    def repair(self, **notes: object) -> None:
        """Backfill the rows missed from any load, and mark all loads as applied."""
        initial_sales = silver_sales(self.lake.read(SALES))
        missed_rows = materialize(
            find_missed_rows(self.table.read(), initial_sales, self.arrivals)
        )
        previous_manifest = asdict(replace(self.table.pointer, notes={}))
        self._upsert(
            missed_rows, self.pending(), before_repair=previous_manifest, **notes
        )

    def _upsert(
        self, batch: DataFrame, loads: Collection[int], **notes: object
    ) -> None:
        """Append a batch and record the existing IDs it replaces, without rewriting stored rows.

        Few IDs are replaced, so readers can broadcast them even when the batches are large.
        """
        table = self.table
        version = self.table.pointer.writes
        existing = table.read().select("sale_id", "sale_date")
        replaced = materialize(bitmap_semi_join(existing, batch, "sale_id"))
        # Safe to collect: one row per calendar date.
        affected_dates = (
            replaced.unionByName(batch.select("sale_date"), allowMissingColumns=True)
            .groupBy(F.col("sale_date").cast("string"))
            .agg(F.bool_or(F.isnull("sale_id")))
            .collect()
        )
        version_by_date = {day or _UNDATED: version + 1 for day, _ in affected_dates}
        table.append(
            batch,
            replacing=replaced,
            loads=[*self.applied, *loads],
            reached=max(
                (day for day, has_new_rows in affected_dates if day and has_new_rows),
                default=None,
            ),
            changed=table.notes.get("changed", {}) | version_by_date,
            tracked_from=table.notes.get("tracked_from", version),
            **notes,
        )


def _partition_year_month() -> Column:
    """Return YYYYMM (e.g. 202506) from the partition columns, so filters on it prune partitions."""
    return F.col("sale_year") * 100 + F.col("sale_month")


def update_hourly_sales(warehouse: Warehouse) -> None:
    """Refresh the hourly mart from silver sales, recomputing only the dates that changed."""
    sales = warehouse.table(tables.SILVER_SALES)
    mart = warehouse.resume(tables.HOURLY_SALES)
    synced_version = mart.notes.get("sales_writes", 0)
    if synced_version == sales.pointer.writes:
        return
    if synced_version >= sales.notes.get("tracked_from", sales.pointer.writes):
        stale_keys = {
            day
            for day, version in sales.notes["changed"].items()
            if version > synced_version
        }
        stale_dates = sorted(map(date.fromisoformat, stale_keys - {_UNDATED}))
        stale_months = sorted({day.year * 100 + day.month for day in stale_dates})
        is_stale = F.col("sale_date").isin(stale_dates)
        partition_filter = _partition_year_month().isin(stale_months)
        if _UNDATED in stale_keys:
            is_stale = is_stale | F.isnull("sale_date")
            partition_filter = partition_filter | F.isnull("sale_year")
        recomputed = marts.hourly_sales(
            sales.read().filter(partition_filter & is_stale)
        )
        refreshed = (
            mart.read().filter(~is_stale.eqNullSafe(True)).unionByName(recomputed)
        )
    else:
        refreshed = marts.hourly_sales(sales.read())
    mart.replace(refreshed, sales_writes=sales.pointer.writes)


def incremental_sales_load(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    lookback: timedelta = NO_LOOKBACK,
) -> DataFrame:
    """Upsert each pending load into silver sales using a high-water mark, and return the table.

    Without a lookback, sales whose timestamp is null or not after the high-water mark are dropped.
    """
    loader = SalesLoader(
        Lake(spark, lake_dir), Warehouse(spark, warehouse_dir), lookback
    )
    loader.initialize()
    return loader.catch_up()


def incremental_load_lookback(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    lookback: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Load incrementally, capturing late-arriving sales and corrections in the lookback window."""
    sales = incremental_sales_load(spark, lake_dir, warehouse_dir, lookback)
    return sales.drop(
        "sale_date", "sale_year", "sale_month", "sale_day", "weekday", "sale_hour"
    )


def incremental_hourly_sales(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply pending loads, refresh the hourly mart after each one, and return the mart's metrics.

    Only dates with added or removed sales are recomputed; the result equals a full rebuild.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    loader = SalesLoader(Lake(spark, lake_dir), warehouse)
    loader.initialize()
    update_hourly_sales(warehouse)
    for load_no in loader.pending():
        loader.apply(load_no)
        update_hourly_sales(warehouse)
    mart = warehouse.read(tables.HOURLY_SALES)
    return mart.drop("sale_year", "sale_month", "sale_day", "weekday_name")


def incremental_load_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Reconcile each load's row counts: accepted, replaced and dropped by the high-water mark.

    A strict high-water mark silently drops late-arriving rows. This reports how many, which shows
    whether a lookback is needed. No tables are written.
    """
    lake = Lake(spark, lake_dir)
    return audit_loads(lake.read(SALES), lake.read(SALES_ARRIVALS))


def sales_restatement(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill silver sales with rows dropped by the high-water mark, and restate daily revenue.

    Afterwards each sale has the rows from the latest load that contains it, and the hourly mart is
    in sync. A supplied warehouse must already contain silver sales; a trial run loads them first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    loader = SalesLoader(Lake(spark, lake_dir), warehouse)
    if not warehouse_dir:
        loader.initialize()
        loader.catch_up()
    sales = loader.table
    mart_version = warehouse.table(tables.HOURLY_SALES).pointer.writes
    # A repair with no later mart write was interrupted, and only the mart refresh remains.
    if sales.notes.get("mart_writes") != mart_version or loader.pending():
        loader.repair(mart_writes=mart_version)
    update_hourly_sales(warehouse)
    return restated_days(
        sales.read(TableManifest(**sales.notes["before_repair"])), sales.read()
    )
