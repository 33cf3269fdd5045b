"""The end-to-end build: bronze views, then silver tables, then the gold marts."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import JobError
from tillhouse.functions.amounts import MONEY_TYPE
from tillhouse.functions.labels import DEFAULT_THRESHOLDS, SegmentThresholds
from tillhouse.operators.customer_analysis import summarize_segment_changes
from tillhouse.operators.frames import with_label_columns, union_all
from tillhouse.plans import tables
from tillhouse.plans.layers import publish_bronze_view
from tillhouse.plans.models import (
    BRONZE_VIEWS,
    MART_INPUTS,
    SILVER_MODELS,
    build_mart,
    build_silver,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.warehouse import TableSpec, Warehouse

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")

_SOURCES = {view: source for source, view in BRONZE_VIEWS.items()}
_MODELS = {BRONZE: list(_SOURCES), SILVER: list(SILVER_MODELS), GOLD: list(MART_INPUTS)}
_INPUTS = {
    **{spec: (BRONZE_VIEWS[source],) for spec, (source, _) in SILVER_MODELS.items()},
    **MART_INPUTS,
}


class BuildError(JobError):
    """Raised when models fail to build. Failed and skipped models keep their previous tables."""

    def __init__(self, failed: dict[TableSpec, Exception], skipped: list[TableSpec]):
        lines = [f"{spec} failed: {error}" for spec, error in failed.items()]
        super().__init__(
            "\n".join([*lines, *(f"{spec} was skipped" for spec in skipped)])
        )
        self.failed = failed
        self.skipped = skipped


def build_layers(
    lake: Lake,
    warehouse: Warehouse,
    layers: Sequence[str] = LAYERS,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
    publishers: Mapping[TableSpec, Callable[[], DataFrame]] | None = None,
) -> dict[TableSpec, DataFrame]:
    """Publish the selected layers, building the models within each layer concurrently.

    Marts are built from the stored silver tables. A failure skips only its downstream models and is
    raised as `BuildError` after the others finish. A model in `publishers` uses that callable
    instead of the default rebuild.
    """
    if not layers or not set(layers) <= set(LAYERS):
        raise ValueError(f"Choose layers from {', '.join(LAYERS)}, not {list(layers)}")
    published, failed, skipped = {}, {}, []

    def publish_model(spec: TableSpec) -> DataFrame:
        if publishers and spec in publishers:
            return publishers[spec]()
        if spec in _SOURCES:
            return publish_bronze_view(lake, warehouse, _SOURCES[spec])
        if spec in SILVER_MODELS:
            return warehouse.publish(spec, build_silver(spec, lake))
        return warehouse.publish(spec, build_mart(spec, warehouse.read, thresholds))

    def try_publish(spec: TableSpec) -> None:
        if any(
            upstream in failed or upstream in skipped
            for upstream in _INPUTS.get(spec, ())
        ):
            skipped.append(spec)
            return
        try:
            published[spec] = publish_model(spec)
        except Exception as error:
            failed[spec] = error

    for layer in LAYERS:
        if layer in layers:
            run_concurrently(
                lake.spark, (partial(try_publish, spec) for spec in _MODELS[layer])
            )
    if failed:
        raise BuildError(failed, skipped) from next(iter(failed.values()))
    return published


def refresh_layers(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    layers: Sequence[str] = LAYERS,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Rebuild the given layers (all by default) and report each model's row count and revenue."""
    warehouse = Warehouse(spark, warehouse_dir)
    published = build_layers(Lake(spark, lake_dir), warehouse, layers, thresholds)

    def summarize_model(df: DataFrame) -> DataFrame:
        revenue = F.sum("revenue") if "revenue" in df.columns else F.lit(None)
        return df.agg(
            F.count("*").alias("row_count"), revenue.cast(MONEY_TYPE).alias("revenue")
        )

    return union_all(
        with_label_columns(
            summarize_model(published[spec]), layer=layer, model=spec.name
        )
        for layer, specs in _MODELS.items()
        for spec in specs
        if spec in published
    )


def refresh_gold_only(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    thresholds: SegmentThresholds = SegmentThresholds(vip=15_000),
) -> DataFrame:
    """Rebuild marts from stored silver tables with new thresholds and summarize segment changes.

    If `warehouse_dir` is given, the warehouse must already be built. Otherwise one is built first
    with the standard thresholds.
    """
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse_dir:
        build_layers(lake, warehouse)
    for spec in SILVER_MODELS:
        warehouse.table(spec).require()
    before_df = warehouse.read(tables.CUSTOMER_SEGMENTS)
    after_df = build_layers(lake, warehouse, [GOLD], thresholds)[
        tables.CUSTOMER_SEGMENTS
    ]
    return summarize_segment_changes(before_df, after_df)
