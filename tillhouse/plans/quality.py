"""Data quality jobs: the full report, failing-row details and reconciliations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.labels import CHANNELS
from tillhouse.operators import quality, sales_checks
from tillhouse.operators.frames import with_label_columns, union_all
from tillhouse.operators.quality import FAIL, RELATIONSHIPS
from tillhouse.plans import defaults, rules, tables
from tillhouse.plans.models import (
    BRONZE_VIEWS,
    SILVER_MODELS,
    Models,
    warehouse_with_marts,
)
from tillhouse.plans.refresh import build_layers
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import (
    CORE_SOURCES,
    CUSTOMERS,
    PRODUCTS,
    SALES,
    SALES_ARRIVALS,
)
from tillhouse.sources.warehouse import Warehouse


def quality_report(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all quality checks on the sources and published layers and return each check's status.

    If `warehouse_dir` is given, the warehouse is only read; otherwise the layers are built first.
    To raise on a failed check, as the CLI does, pass the report to `quality.raise_on_failure`.
    """
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse_dir:
        build_layers(lake, warehouse)
    table_dfs = {
        spec.name: warehouse.read(spec) for spec in (*SILVER_MODELS, *tables.MARTS)
    }
    for source, view in BRONZE_VIEWS.items():
        # A bronze view only selects its source's declared columns, so both can share a DataFrame.
        table_dfs[source.name] = table_dfs[view.name] = lake.read(source)
    return quality.quality_report(table_dfs, rules.rules_for(table_dfs))


def source_freshness(
    spark: SparkSession, lake_dir: str, as_of: datetime = defaults.REPORT_TIME
) -> DataFrame:
    """Check the age of each source's latest row against its warning and error thresholds.

    This detects stale sources even when their loads succeed. A source with no timestamps gets an
    error status.
    """
    lake = Lake(spark, lake_dir)
    source_dfs = {source.name: lake.read(source) for source in CORE_SOURCES}
    return quality.source_freshness(source_dfs, rules.FRESHNESS_RULES, as_of)


def check_not_null(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List every null value in the four core sources, with its row's ID and timestamp.

    A row with three nulls is listed three times. Empty strings are not treated as null.
    """
    lake = Lake(spark, lake_dir)
    return union_all(
        quality.check_not_null(lake.read(source), *source.columns).select(
            F.lit(source.name).alias("table_name"),
            "column_name",
            F.col(source.id_column).alias("row_id"),
            F.col(source.time_column).alias("row_time"),
        )
        for source in CORE_SOURCES
    )


def check_unique(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List duplicate sale, customer and product IDs.

    One distinct row indicates exact duplicates; more than one indicates conflicting versions.
    """
    lake = Lake(spark, lake_dir)
    return union_all(
        with_label_columns(
            quality.find_duplicate_ids(lake.read(source), source.id_column),
            table_name=source.name,
            column_name=source.id_column,
        ).withColumnRenamed(source.id_column, "id_value")
        for source in (SALES, CUSTOMERS, PRODUCTS)
    )


def check_accepted_values(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List invalid channel values in the sales source and its incremental batches.

    Each raw value is reported with its row count so it can be traced to a point-of-sale terminal.
    """
    lake = Lake(spark, lake_dir)
    return union_all(
        with_label_columns(
            quality.check_accepted_values(lake.read(source), "channel", CHANNELS),
            table_name=source.name,
            column_name="channel",
        ).withColumnRenamed("channel", "bad_value")
        for source in (SALES, SALES_ARRIVALS)
    )


def check_relationships(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List orphan source rows that reference a nonexistent customer or product.

    These rows get no customer name or are dropped from the pricing mart. Null foreign keys pass.
    """
    lake = Lake(spark, lake_dir)
    source_by_model = {spec.name: source for spec, (source, _) in SILVER_MODELS.items()}

    def find_orphan_rows(rule: quality.Rule) -> DataFrame:
        child = source_by_model[rule.table]
        parent = source_by_model[rule.parent]
        orphans_df = quality.check_relationship(
            lake.read(child), rule.column, lake.read(parent)
        )
        return with_label_columns(
            orphans_df.select(
                F.col(rule.column).alias("missing_id"),
                (F.col("sale_id") if child is SALES else F.lit(None)).alias("sale_id"),
                F.col(child.time_column).alias("row_time"),
            ),
            table_name=child.name,
            column_name=rule.column,
            parent_table=parent.name,
            severity=rule.severity,
        )

    return union_all(
        find_orphan_rows(r)
        for r in rules.KEY_AND_VALUE_RULES
        if r.check == RELATIONSHIPS
    )


def sales_quarantine(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split sales into accepted and quarantine tables, with failure reasons, and return the union.

    Unlike the quality report, this stops invalid rows from reaching consumers of the accepted
    table. Rows with only warnings are accepted.
    """
    lake = Lake(spark, lake_dir)
    validated_df = sales_checks.validate_sales(
        *map(lake.read, (SALES, CUSTOMERS, PRODUCTS))
    )
    published_dfs = Warehouse(spark, warehouse_dir).publish_split(
        validated_df, tables.ACCEPTED_SALES, tables.REJECTED_SALES, f"status = '{FAIL}'"
    )
    return union_all(published_dfs)


def revenue_reconciliation(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile silver sales revenue with each stored mart and break down the differences.

    Mart totals differ because joins drop or fan out sales rows. Any ``unexplained`` amount means
    that a mart is stale or incorrect.
    """
    warehouse = warehouse_with_marts(spark, lake_dir, warehouse_dir)
    mart_dfs = {spec.name: warehouse.read(spec) for spec in tables.MARTS}
    silver = Models(spark, lake_dir, warehouse_dir)
    return sales_checks.reconcile_revenue(
        silver.sales, silver.customers, silver.products, silver.prices, mart_dfs
    )
