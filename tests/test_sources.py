"""Tests for lake reads, raw table and database loads, and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.corner_shop import SAMPLE_SHOP_TABLES
from tests.support import (
    add_parquet_file,
    make_arrow_table,
    assert_same_rows,
    new_session_with_conf,
    values,
    write_lake,
)
from tillhouse.plans import layers
from tillhouse.plans.tables import MARTS
from tillhouse.sources.database import Database
from tillhouse.sources.lake import Lake, SourceError
from tillhouse.sources.schemas import CUSTOMERS, PRODUCTS, SALES, SALES_ARRIVALS
from tillhouse.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_bucketed,
    create_scratch_folder,
    scratch_scope,
)
from tillhouse.streaming.sales import stream_hourly_sales, stream_quality_monitor


def write_altered_lake(folder: Path, sources, transform) -> str:
    """Write the sample lake, applying `transform` to the tables in `sources`."""
    write_lake(folder, SAMPLE_SHOP_TABLES)
    for source in sources:
        table = transform(make_arrow_table(source, SAMPLE_SHOP_TABLES[source]))
        pq.write_table(table, folder / f"{source.name}.parquet" / "part-000.parquet")
    return str(folder)


def test_bronze_views_drop_extra_columns_and_write_no_data(
    spark, tmp_path, warehouse_dir
):
    lake = write_altered_lake(
        tmp_path / "lake", [SALES], lambda t: t.add_column(0, "till", t["channel"])
    )
    layers.bronze_views(spark, lake, warehouse_dir)
    for name in ("bronze_sales", "bronze.bronze_sales"):
        assert spark.table(name).columns == SALES.columns
        assert spark.table(name).count() == 6
    assert not Path(warehouse_dir).exists()


def test_supports_string_ids(spark, tmp_path):
    def cast_ids_to_string(table):
        ids = table["customer_id"].cast(pa.string())
        return table.drop_columns("customer_id").append_column("customer_id", ids)

    lake = write_altered_lake(tmp_path, [SALES, CUSTOMERS], cast_ids_to_string)
    assert values(layers.customer_segments(spark, lake), "customer_id") == list("12349")
    assert sorted(values(stream_hourly_sales(spark, lake), "unique_customers")) == [
        1,
        1,
        1,
        1,
        2,
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="no table shop_sales"):
        layers.silver_sales(spark, str(tmp_path))


def test_partitioned_table_supports_reads_pruning_and_streaming(spark, tmp_path):
    for source in (CUSTOMERS, PRODUCTS):
        add_parquet_file(tmp_path, source, SAMPLE_SHOP_TABLES[source])
    rows = [(*sale, index % 2) for index, sale in enumerate(SAMPLE_SHOP_TABLES[SALES])]
    folder = tmp_path / "sales_arrivals.parquet"
    pq.write_to_dataset(
        make_arrow_table(SALES_ARRIVALS, rows), folder, partition_cols=["load_no"]
    )
    partition_df = Lake(spark, str(tmp_path)).read(SALES_ARRIVALS).filter("load_no = 1")
    assert_same_rows(partition_df, make_arrow_table(SALES_ARRIVALS, rows[1::2]))
    assert (
        "PartitionFilters: [isnotnull(load_no"
        in partition_df._jdf.queryExecution().toString()
    )
    assert values(stream_quality_monitor(spark, str(tmp_path)), "sale_rows") == [3, 3]


def test_database_write_reloads_after_duplicate_task_commit(spark, monkeypatch):
    original_save = DataFrameWriter.save

    def duplicate_first_save(writer):
        monkeypatch.undo()
        original_save(writer)
        original_save(writer, mode="append")

    database = Database.embedded(spark)
    monkeypatch.setattr(DataFrameWriter, "save", duplicate_first_save)
    database.write(spark.range(3), "numbers")
    assert sorted(values(database.read("numbers"), "id")) == [0, 1, 2]


def test_database_reads_url_and_options_from_spark_conf(spark):
    # The URL and user are dummy values.
    options = {"url": "jdbc:postgresql://db.invalid/shop", "user": "loader"}
    conf = {
        f"spark.tillhouse.database.{name}": value for name, value in options.items()
    }
    database = Database.from_settings(new_session_with_conf(spark, conf))
    assert {"url": database.url, **database.options} == options


def test_scratch_data_stays_in_checkpoint_dir_until_scope_exits(spark):
    outer_df = materialize(spark.range(5))
    with scratch_scope():
        file = Path(materialize(spark.range(5)).inputFiles()[0].removeprefix("file:"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.parent.exists()
    assert outer_df.count() == 5


def test_checkpointer_deletes_previous_iteration_after_storing_next(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(5))
    file = Path(first_df.inputFiles()[0].removeprefix("file:"))
    assert checkpointer.store(first_df.filter("id > 1")).count() == 3
    assert not file.parent.exists()


def test_grouping_by_bucket_key_avoids_shuffle(spark):
    bucketed_df = materialize_bucketed(
        spark.range(9).selectExpr("id % 3 AS key"), "key"
    )
    counts = bucketed_df.groupBy("key").count()
    assert "Exchange" not in counts._jdf.queryExecution().toString()
    assert values(counts, "count") == [3, 3, 3]
    assert not spark.catalog.listTables(pattern="tillhouse_scratch*")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")
