"""Streaming jobs for sales: silver ingestion, upserts, hourly and customer totals, and checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import line_revenue, safe_divide, sum_or_zero
from tillhouse.functions.calendar import hour_start
from tillhouse.functions.labels import DEFAULT_THRESHOLDS, SegmentThresholds
from tillhouse.operators.bitmaps import build_id_bitmaps, subtract_bitmaps
from tillhouse.operators.customer_analysis import compute_customer_totals
from tillhouse.operators.frames import all_not_null
from tillhouse.operators.layers import silver_sales
from tillhouse.operators.marts import HOURLY_ID_COUNTS
from tillhouse.operators.ordered import max_row_per_key
from tillhouse.operators.sales_checks import (
    count_delivery_failures,
    validate_deliveries,
)
from tillhouse.plans import tables
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import CUSTOMERS, PRODUCTS, SALES, SALES_ARRIVALS
from tillhouse.sources.scratch import materialize, materialize_if_large
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import (
    AVAILABLE_NOW,
    AppendOnlyStateStore,
    Pace,
    IdempotentTable,
    run_stream,
)

# Sort order for deduplicating by sale_id. Covers all other columns, so the result is deterministic.
DEDUP_ORDER_COLUMNS = (
    "load_no",
    "sold_at",
    "quantity",
    "unit_price",
    "customer_id",
    "product_id",
    "channel",
)

_INITIAL_LOAD_BATCH_ID = -1


def stream_silver_sales(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append incoming sales to a silver table using Spark's exactly-once file sink."""
    output_dir = Warehouse(spark, warehouse_dir).root / tables.STREAMED_SALES_FOLDER
    sales = silver_sales(Lake(spark, lake_dir).stream(SALES, pace.files_per_batch))
    run_stream(
        sales.writeStream.format("parquet").option("path", str(output_dir)),
        output_dir,
        pace,
    )
    return spark.read.schema(sales.schema).parquet(str(output_dir))


def stream_sales_upsert(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert new and corrected sales, keeping the greatest row per sale by `DEDUP_ORDER_COLUMNS`.

    The target is initialized from the sales table. Rows with a null `sale_id` are quarantined.
    """
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    target_table = IdempotentTable(warehouse, tables.CURRENT_SALES)
    quarantine_table = IdempotentTable(warehouse, tables.SALES_WITHOUT_ID)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.write_batch(batch_id, batch_df.filter(F.isnull("sale_id")))
        incoming = batch_df.filter(all_not_null("sale_id"))
        if not target_table.exists:
            target_table.write_batch(batch_id, _get_latest_sales(incoming))
            return
        existing = target_table.rows_like(incoming).drop("revenue")
        target_table.write_batch(
            batch_id, _get_latest_sales(incoming.unionByName(existing)), existing
        )

    if not target_table.exists:
        initial_sales = lake.read(SALES).withColumn("load_no", F.lit(None).cast("int"))
        process_batch(initial_sales, _INITIAL_LOAD_BATCH_ID)
    return target_table.follow(
        lake.stream(SALES_ARRIVALS, pace.files_per_batch), process_batch, pace
    )


def _get_latest_sales(sales: DataFrame) -> DataFrame:
    revenue = line_revenue(F.col("quantity"), F.col("unit_price")).alias("revenue")
    return max_row_per_key(sales, ["sale_id"], DEDUP_ORDER_COLUMNS).select(
        *sales.columns, revenue
    )


def stream_hourly_sales(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate hourly revenue, units, exact distinct counts and average ticket.

    Batch sums are added to the stored totals. Distinct counts increase only for IDs not yet
    seen in that hour, which are tracked in one state store per ID column.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    hourly_table = IdempotentTable(warehouse, tables.LIVE_HOURLY_SALES)
    state_stores = {
        id_col: AppendOnlyStateStore(warehouse, spec, "sale_date")
        for id_col, spec in tables.HOURLY_IDS.items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales = silver_sales(batch_df.filter(all_not_null("sold_at")))
        sales = sales.withColumn(
            "hour_start", hour_start(F.col("sale_date"), F.col("sale_hour"))
        )
        partial_aggs = sales.select(
            "hour_start",
            "revenue",
            F.col("quantity").alias("units"),
            all_not_null("revenue").cast("long").alias("priced_rows"),
        )
        for count_col, id_col in HOURLY_ID_COUNTS.items():
            counts = _count_new_ids(state_stores[id_col], sales, id_col, batch_id).toDF(
                "hour_start", count_col
            )
            partial_aggs = partial_aggs.unionByName(counts, allowMissingColumns=True)
        existing = hourly_table.rows_like(sales) if hourly_table.exists else None
        if existing is not None:
            partial_aggs = partial_aggs.unionByName(existing.drop("avg_ticket"))
        totals = partial_aggs.groupBy("hour_start").agg(
            F.sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            *(
                sum_or_zero(count_col).alias(count_col)
                for count_col in HOURLY_ID_COUNTS
            ),
            safe_divide(F.sum("revenue"), F.sum("priced_rows")).alias("avg_ticket"),
            F.sum("priced_rows").alias("priced_rows"),
        )
        hourly_table.write_batch(batch_id, totals, replacing=existing)

    stream = Lake(spark, lake_dir).stream(SALES, pace.files_per_batch)
    return hourly_table.follow(stream, process_batch, pace).drop("priced_rows")


def _count_new_ids(
    state_store: AppendOnlyStateStore, sales: DataFrame, id_col: str, batch_id: int
) -> DataFrame:
    """Record `id_col` values not yet seen in their hour and return partial counts to sum by hour."""
    keys = ["sale_date", "hour_start"]
    new_bitmaps = build_id_bitmaps(sales, keys, id_col)
    if state_store.exists:
        new_bitmaps = subtract_bitmaps(
            materialize_if_large(new_bitmaps),
            state_store.read().filter(state_store.days_of(sales)),
            keys,
        )
    state_store.record(batch_id, new_bitmaps.withColumn("batch_id", F.lit(batch_id)))

    # Read back from the state store, because a replayed batch treats its own IDs as already seen.
    stored_bitmaps = state_store.read().filter(F.col("batch_id") == batch_id)
    return stored_bitmaps.select("hour_start", F.bit_count("bits"))


def stream_customer_segments(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Maintain each customer's running revenue and segment.

    Spark keeps one state row per customer and emits only the rows updated by each batch.
    """
    segments_table = IdempotentTable(
        Warehouse(spark, warehouse_dir), tables.LIVE_SEGMENTS
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        # The batch must be evaluated for Spark to update its state; materialize to do so only once.
        updates = materialize(updates)
        segments_table.write_batch(batch_id, updates, replacing=updates)

    sales = silver_sales(Lake(spark, lake_dir).stream(SALES, pace.files_per_batch))
    return segments_table.follow(
        compute_customer_totals(sales, thresholds), process_batch, pace
    )


def stream_quality_monitor(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally count data quality check failures for each sales delivery."""
    lake = Lake(spark, lake_dir)
    checks_table = IdempotentTable(
        Warehouse(spark, warehouse_dir), tables.DELIVERY_CHECKS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        failure_counts = count_delivery_failures(
            batch_df, lake.read(CUSTOMERS), lake.read(PRODUCTS)
        )
        if checks_table.exists:
            failure_counts = failure_counts.unionByName(
                checks_table.rows_like(batch_df).drop("status")
            )
        checks_table.write_batch(
            batch_id, validate_deliveries(failure_counts), replacing=batch_df
        )

    return checks_table.follow(
        lake.stream(SALES_ARRIVALS, pace.files_per_batch), process_batch, pace
    )
