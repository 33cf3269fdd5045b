"""Tests for atomic writes to warehouse tables."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, count_rows_on_disk, to_tuples, values
from tillhouse.operators.frames import create_local_df
from tillhouse.plans.maintenance import compact_tables
from tillhouse.plans.tables import LIVE_SEGMENTS
from tillhouse.sources.warehouse import MissingTableError, TableSpec, Warehouse

UNPARTITIONED_SPEC = TableSpec("testing", "whole")
PARTITIONED_SPEC = TableSpec("testing", "by_tens", key=("id",), partition_by=("tens",))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "a warehouse [1]"))


def ids(rows) -> list[int]:
    return sorted(values(rows, "id"))


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    snapshot_df = warehouse.publish(UNPARTITIONED_SPEC, spark.range(3))
    warehouse.publish(UNPARTITIONED_SPEC, snapshot_df.filter("id > 0"))
    assert ids(snapshot_df) == [0, 1, 2]
    assert (
        ids(warehouse.read(UNPARTITIONED_SPEC))
        == ids(spark.table("testing.whole"))
        == [1, 2]
    )


def test_nothing_is_published_if_any_write_fails(spark, warehouse):
    warehouse.publish(UNPARTITIONED_SPEC, spark.range(1))
    failing_df = spark.range(1).withColumn(
        "tens", F.raise_error("failed by the test").cast("int")
    )
    with pytest.raises(Exception, match="failed by the test"):
        warehouse.publish_together(
            {UNPARTITIONED_SPEC: spark.range(5), PARTITIONED_SPEC: failing_df}
        )
    assert ids(warehouse.read(UNPARTITIONED_SPEC)) == [0]
    with pytest.raises(MissingTableError, match="testing.by_tens"):
        warehouse.read(PARTITIONED_SPEC)


def test_batches_upsert_by_key_without_rewriting_existing_rows(either_size, warehouse):
    def make_df(*pairs):
        return create_local_df(either_size, pairs, "tens long, id long")

    table = Warehouse(either_size, str(warehouse.root)).table(PARTITIONED_SPEC)
    table.append(make_df((0, 1), (0, 1), (0, 2), (None, 3), (0, None)))
    updates_df = make_df((1, 1), (1, 4), (1, 4), (1, 5), (1, None))
    table.append(updates_df, replacing=updates_df)
    table.append(make_df((2, 2)), replacing=make_df((0, 3), (0, 5)))

    expected = [(0, 2), (0, None), (1, 1), (1, 4), (1, 4), (1, None), (2, 2)]
    for actual_df in (
        table.read(),
        warehouse.read(PARTITIONED_SPEC),
        either_size.table(str(PARTITIONED_SPEC)),
    ):
        assert actual_df.dtypes == [("tens", "bigint"), ("id", "bigint")]
        assert_same_rows(actual_df, expected)
    assert count_rows_on_disk(warehouse.root) == 5 + (5 + 4) + (1 + 2)


def test_empty_table_preserves_schema(spark, warehouse):
    empty_df = spark.range(0).selectExpr("id", "id div 10 AS tens")
    for df in (
        warehouse.publish(PARTITIONED_SPEC, empty_df),
        spark.table(str(PARTITIONED_SPEC)),
    ):
        assert df.dtypes == empty_df.dtypes and df.isEmpty()


def test_compaction_merges_folders_and_preserves_rows_and_progress(spark, warehouse):
    table = warehouse.table(LIVE_SEGMENTS)
    for batch_id in range(3):
        batch_df = spark.range(batch_id, 4).selectExpr(
            "id AS customer_id", f"{batch_id} AS batch"
        )
        table.append(batch_df, replacing=batch_df, batch_id=batch_id)
    assert to_tuples(compact_tables(spark, str(warehouse.root))) == [
        (str(LIVE_SEGMENTS), 2)
    ]
    compacted = warehouse.table(LIVE_SEGMENTS)
    assert (len(compacted.pointer.folders), compacted.pointer.writes) == (1, 3)
    assert compacted.notes == {"batch_id": 2}
    assert_same_rows(compacted.read(), [(0, 0), (1, 1), (2, 2), (3, 2)])


def test_publish_split_routes_each_row_to_one_table_even_if_other_is_empty(
    spark, warehouse
):
    quarantine_spec = TableSpec("testing", "aside")
    for condition, expected in [
        ("nullif(id, 2) > 0", [[0, 2], [1]]),
        ("true", [[], [0, 1, 2]]),
    ]:
        published_dfs = warehouse.publish_split(
            spark.range(3), UNPARTITIONED_SPEC, quarantine_spec, condition
        )
        assert list(map(ids, published_dfs)) == expected


def test_temporary_warehouse_is_not_registered_in_catalog(spark):
    Warehouse(spark).publish(TableSpec("trial", "numbers"), spark.range(1))
    assert not spark.catalog.databaseExists("trial")
