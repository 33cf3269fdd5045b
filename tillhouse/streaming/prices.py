"""Streaming jobs for competitor price history, price alerts, and sales above the market price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.calendar import event_date
from tillhouse.operators.frames import all_not_null
from tillhouse.operators.history import (
    get_latest_prices,
    price_versions,
    get_price_version_changes,
    filter_valid_observations,
)
from tillhouse.operators.layers import silver_competitor_prices
from tillhouse.operators.market import current_price_alerts, filter_valid_prices
from tillhouse.operators.skew import select_join_keys, lookup_join
from tillhouse.plans import tables
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import COMPETITOR_PRICES, PRODUCTS, SALES
from tillhouse.sources.scratch import materialize_if_large
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import (
    AVAILABLE_NOW,
    AppendOnlyStateStore,
    Pace,
    IdempotentTable,
)

_PRODUCT_DAY_KEYS = ("product_id", "sale_date")


def stream_price_history(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain SCD Type 2 price history by event time, handling late-arriving observations.

    A late price can split a version at previously redundant observations, so all observations
    are kept in a state store. Each batch writes only new or changed versions.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history_table = IdempotentTable(warehouse, tables.LIVE_PRICE_HISTORY)
    state_store = AppendOnlyStateStore(
        warehouse, tables.PRICE_JOURNAL, "collected_date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = silver_competitor_prices(batch_df)
        state_store.record(batch_id, incoming)
        if not history_table.exists:
            history_table.write_batch(batch_id, price_versions(incoming))
        elif not history_table.has_batch(batch_id):
            (min_date,) = incoming.agg(F.min("collected_date")).first()
            recent_prices = state_store.read().filter(
                F.col("collected_date") >= min_date
            )
            stale_versions, new_versions = get_price_version_changes(
                history_table.read(), recent_prices, incoming
            )
            history_table.write_batch(batch_id, new_versions, replacing=stale_versions)

    stream = Lake(spark, lake_dir).stream(COMPETITOR_PRICES, pace.files_per_batch)
    return history_table.follow(filter_valid_observations(stream), process_batch, pace)


def stream_price_alerts(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain alerts for products priced above every competitor's latest price."""
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    alerts_table = IdempotentTable(warehouse, tables.PRICE_ALERTS)
    prices_table = IdempotentTable(warehouse, tables.CURRENT_PRICES)
    products = lake.read(PRODUCTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = filter_valid_prices(batch_df)
        product_ids = select_join_keys(incoming, ["product_id"])
        latest_prices = get_latest_prices(incoming)
        existing = None
        if prices_table.exists:
            existing = prices_table.rows_like(incoming)
            latest_prices = get_latest_prices(incoming.unionByName(existing))
        prices_table.write_batch(batch_id, latest_prices, replacing=existing)
        market_prices = prices_table.rows_like(product_ids, "product_id")
        alerts = current_price_alerts(
            lookup_join(products, product_ids, ["product_id"], "semi"), market_prices
        )
        alerts_table.write_batch(batch_id, alerts, replacing=product_ids)

    return alerts_table.follow(
        lake.stream(COMPETITOR_PRICES, pace.files_per_batch), process_batch, pace
    )


def stream_sales_vs_prices(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count units sold above the market minimum per product and day with both sales and prices.

    Both streams are aggregated into one state store instead of using a stream-stream join. Units
    are tracked per unit price because a late observation can still lower the day's minimum.
    """
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    comparison_table = IdempotentTable(warehouse, tables.SALES_VS_PRICES)
    state_store = AppendOnlyStateStore(warehouse, tables.PRODUCT_DAYS, "sale_date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs = batch_df.groupBy(*_PRODUCT_DAY_KEYS, "unit_price").agg(
            F.count("sold_at").alias("sale_rows"),
            F.sum("quantity").alias("units"),
            F.count("competitor_price").alias("observations"),
            F.min("competitor_price").alias("market_min"),
        )
        state_store.record(batch_id, partial_aggs)
        if not comparison_table.exists:
            comparison_table.write_batch(
                batch_id, _join_daily_sales_and_prices(state_store.read())
            )
            return
        batch_keys = select_join_keys(batch_df, _PRODUCT_DAY_KEYS)
        stored_aggs = state_store.read().filter(state_store.days_of(batch_keys))
        affected_aggs = materialize_if_large(
            lookup_join(stored_aggs, batch_keys, _PRODUCT_DAY_KEYS, "semi")
        )
        # Once a day has both sales and prices it always will, so no row ever needs deleting.
        comparison_table.write_batch(
            batch_id, _join_daily_sales_and_prices(affected_aggs), replacing=F.lit(True)
        )

    sales = lake.stream(SALES, pace.files_per_batch)
    prices = lake.stream(COMPETITOR_PRICES, pace.files_per_batch).filter(
        "competitor_price > 0"
    )
    events = (
        sales.select("product_id", "sold_at", "quantity", "unit_price")
        .unionByName(prices.drop("competitor"), allowMissingColumns=True)
        .withColumn("sale_date", event_date(F.coalesce("sold_at", "collected_at")))
        .filter(all_not_null(*_PRODUCT_DAY_KEYS))
    )
    return comparison_table.follow(events, process_batch, pace)


def _join_daily_sales_and_prices(partial_aggs: DataFrame) -> DataFrame:
    market_prices = (
        partial_aggs.filter(F.col("observations") > 0)
        .groupBy(*_PRODUCT_DAY_KEYS)
        .agg(
            F.sum("observations").alias("observations"),
            F.min("market_min").alias("market_min"),
        )
    )
    sales = partial_aggs.filter(F.col("sale_rows") > 0).drop(
        "observations", "market_min"
    )
    units_above = F.when(F.col("unit_price") > F.col("market_min"), F.col("units"))
    return (
        lookup_join(sales, market_prices, _PRODUCT_DAY_KEYS, "inner")
        .groupBy(*_PRODUCT_DAY_KEYS)
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.max("observations").alias("observations"),
            F.max("market_min").alias("market_min"),
            sum_or_zero("units").alias("units"),
            sum_or_zero(units_above).alias("units_above_market"),
        )
    )
