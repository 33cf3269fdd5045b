"""Warehouse maintenance. Jobs never delete stored data, since readers may still be using it."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import create_local_df
from tillhouse.plans import tables
from tillhouse.sources.warehouse import Warehouse


def compact_tables(
    spark: SparkSession, warehouse_dir: str, min_batches: int = 1
) -> DataFrame:
    """Compact each table with appended batches into one folder and list the compacted tables.

    Each batch adds read overhead, so run this periodically while loads and streams are paused.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    compacted = []
    for table in map(warehouse.resume, tables.APPEND_TABLES):
        batch_count = max(
            len(table.pointer.folders) - 1, len(table.pointer.key_folders)
        )
        if batch_count >= max(min_batches, 1):
            table.fold()
            compacted.append((str(table.spec), batch_count))
    return create_local_df(spark, compacted, "table_name string, batches_folded int")
