"""Silver and gold model definitions, their dependencies, and accessors for downstream jobs."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.labels import DEFAULT_THRESHOLDS, SegmentThresholds
from tillhouse.operators import layers, marts
from tillhouse.plans import tables
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import COMPETITOR_PRICES, CUSTOMERS, PRODUCTS, SALES
from tillhouse.sources.warehouse import TableSpec, Warehouse

BRONZE_VIEWS = {
    SALES: TableSpec("bronze", "bronze_sales"),
    CUSTOMERS: TableSpec("bronze", "bronze_customers"),
    PRODUCTS: TableSpec("bronze", "bronze_products"),
    COMPETITOR_PRICES: TableSpec("bronze", "bronze_competitor_prices"),
}

SILVER_MODELS = {
    tables.SILVER_SALES: (SALES, layers.silver_sales),
    tables.SILVER_CUSTOMERS: (CUSTOMERS, layers.silver_customers),
    tables.SILVER_PRODUCTS: (PRODUCTS, layers.silver_products),
    tables.SILVER_PRICES: (COMPETITOR_PRICES, layers.silver_competitor_prices),
}

MART_INPUTS = {
    tables.HOURLY_SALES: (tables.SILVER_SALES,),
    tables.CUSTOMER_SEGMENTS: (tables.SILVER_SALES, tables.SILVER_CUSTOMERS),
    tables.PRICE_COMPETITIVENESS: (
        tables.SILVER_PRODUCTS,
        tables.SILVER_PRICES,
        tables.SILVER_SALES,
    ),
}


def build_silver(spec: TableSpec, lake: Lake) -> DataFrame:
    """Build a silver model from its source table in the lake."""
    source, transform = SILVER_MODELS[spec]
    return transform(layers.bronze(lake.read(source), source))


def build_mart(
    spec: TableSpec,
    silver: Callable[[TableSpec], DataFrame],
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build a mart, using `silver` to read its input tables."""
    build = {
        tables.HOURLY_SALES: marts.hourly_sales,
        tables.CUSTOMER_SEGMENTS: partial(
            marts.customer_segments, thresholds=thresholds
        ),
        tables.PRICE_COMPETITIVENESS: marts.price_competitiveness,
    }[spec]
    return build(*map(silver, MART_INPUTS[spec]))


def publish_marts(
    warehouse: Warehouse,
    silver: Callable[[TableSpec], DataFrame],
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> list[DataFrame]:
    """Rebuild the three marts. The previous versions stay in place until all are complete."""
    return warehouse.publish_together(
        {spec: partial(build_mart, spec, silver, thresholds) for spec in tables.MARTS}
    )


def warehouse_with_marts(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Return the given warehouse unchanged, or a temporary one with marts built from the lake."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse_dir:
        publish_marts(warehouse, Models(spark, lake_dir).read)
    return warehouse


class Models:
    """Reads silver tables and marts from a warehouse if given, else derives them from the lake.

    Models derived from the lake are evaluated lazily, so jobs benefit from column pruning.
    """

    def __init__(
        self, spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
    ):
        self.lake = Lake(spark, lake_dir)
        self._stored = Warehouse(spark, warehouse_dir) if warehouse_dir else None

    def read(self, spec: TableSpec) -> DataFrame:
        if self._stored:
            return self._stored.read(spec)
        return (
            build_mart(spec, self.read)
            if spec in MART_INPUTS
            else build_silver(spec, self.lake)
        )

    @cached_property
    def sales(self) -> DataFrame:
        return self.read(tables.SILVER_SALES)

    @cached_property
    def customers(self) -> DataFrame:
        return self.read(tables.SILVER_CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return self.read(tables.SILVER_PRODUCTS)

    @cached_property
    def prices(self) -> DataFrame:
        return self.read(tables.SILVER_PRICES)

    @cached_property
    def hourly(self) -> DataFrame:
        return self.read(tables.HOURLY_SALES)

    @cached_property
    def pricing(self) -> DataFrame:
        return self.read(tables.PRICE_COMPETITIVENESS)

    @cached_property
    def ranked_segments(self) -> DataFrame:
        return self.read(tables.CUSTOMER_SEGMENTS)

    @cached_property
    def segments(self) -> DataFrame:
        """The customer mart without the rank column, avoiding a global sort that few jobs need."""
        if self._stored:
            return self.ranked_segments.drop("revenue_rank")
        return marts.with_segment(marts.customer_revenue(self.sales, self.customers))
