"""Jobs that build individual models and the marts' intermediate datasets.

Marts are built from stored silver tables if a warehouse is given, otherwise from the lake.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.labels import DEFAULT_THRESHOLDS, SegmentThresholds
from tillhouse.operators import marts
from tillhouse.operators.frames import with_label_columns, union_all
from tillhouse.operators.layers import bronze
from tillhouse.operators.quality import null_counts
from tillhouse.plans import tables
from tillhouse.plans.models import BRONZE_VIEWS, Models, build_mart, build_silver
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import Source
from tillhouse.sources.warehouse import TableSpec, Warehouse


def publish_bronze_view(lake: Lake, warehouse: Warehouse, source: Source) -> DataFrame:
    """Register a source as a bronze view in the Spark session and the warehouse catalog."""
    view = BRONZE_VIEWS[source]
    bronze_df = bronze(lake.read(source), source)
    bronze_df.createOrReplaceTempView(view.name)
    warehouse.expose(view, bronze_df.schema, lake.as_sql(source))
    return lake.spark.table(view.name)


def bronze_views(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the four bronze views and return row and null counts for each of their columns.

    The views define the schema for downstream layers. They do not materialize or modify data.
    """
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return union_all(
        with_label_columns(
            null_counts(publish_bronze_view(lake, warehouse, source)),
            view_name=view.name,
        )
        for source, view in BRONZE_VIEWS.items()
    )


def _publish_silver(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None, spec: TableSpec
) -> DataFrame:
    return Warehouse(spark, warehouse_dir).publish(
        spec, build_silver(spec, Lake(spark, lake_dir))
    )


def silver_sales(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver sales table with all sales, adding revenue and date part columns."""
    return _publish_silver(spark, lake_dir, warehouse_dir, tables.SILVER_SALES)


def silver_customers(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver customer table with an unmodified copy of the source."""
    return _publish_silver(spark, lake_dir, warehouse_dir, tables.SILVER_CUSTOMERS)


def silver_products(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver product table with all products, adding the price tier."""
    return _publish_silver(spark, lake_dir, warehouse_dir, tables.SILVER_PRODUCTS)


def silver_competitor_prices(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver competitor price table with all observations and their dates."""
    return _publish_silver(spark, lake_dir, warehouse_dir, tables.SILVER_PRICES)


def _publish_mart(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None,
    spec: TableSpec,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    mart_df = build_mart(spec, Models(spark, lake_dir, warehouse_dir).read, thresholds)
    return marts.sort_mart(
        Warehouse(spark, warehouse_dir).publish(spec, mart_df), spec.name
    )


def hourly_sales(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the hourly sales mart and return it sorted by date, descending.

    The mart feeds the sales page and the daily report. Hours without sales have no row.
    """
    return _publish_mart(spark, lake_dir, warehouse_dir, tables.HOURLY_SALES)


def customer_segments(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Overwrite the customer segments mart and return it sorted by revenue rank.

    The mart feeds the customer page and the daily report. Customers without sales are excluded;
    those with sales but no match in the customer table are included with a null name.
    """
    return _publish_mart(
        spark, lake_dir, warehouse_dir, tables.CUSTOMER_SEGMENTS, thresholds
    )


def price_competitiveness(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the price competitiveness mart and return it sorted by price gap, descending.

    The mart feeds the pricing page and the daily report. It uses all historical competitor prices
    and excludes products that have none.
    """
    return _publish_mart(spark, lake_dir, warehouse_dir, tables.PRICE_COMPETITIVENESS)


def join_sales_customers(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Left join sales to customers to add the customer name and state.

    This is the input to the customer mart. Duplicate ids in the customer table fan out the
    matching sales.
    """
    models = Models(spark, lake_dir, warehouse_dir)
    sales = models.sales.select(
        "sale_id", "sold_at", "customer_id", "product_id", "revenue"
    )
    return marts.join_sales_customers(sales, models.customers)


def join_products_competitors(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Left join products to competitor prices, keeping products with no observations.

    This is the input to the pricing mart's benchmarks.
    """
    models = Models(spark, lake_dir, warehouse_dir)
    return marts.join_products_competitors(
        models.products.select("product_id", "product_name", "category", "list_price"),
        models.prices.drop("collected_date"),
    )


def customer_revenue(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue and purchases per customer, without segment or rank."""
    models = Models(spark, lake_dir, warehouse_dir)
    return marts.customer_revenue(models.sales, models.customers)


def product_sales(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue and units sold per product id, including ids not in the catalogue."""
    return marts.product_sales(Models(spark, lake_dir, warehouse_dir).sales)


def competitor_benchmarks(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate competitor prices per catalogue product, including those with no observations."""
    models = Models(spark, lake_dir, warehouse_dir)
    return marts.competitor_benchmarks(models.products, models.prices)
