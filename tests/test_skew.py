"""Salted joins and split windows match native Spark results while spreading skewed keys."""

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    new_session_with_conf,
    values,
)
from tillhouse.operators.ordered import SplitWindow, rank_rows
from tillhouse.operators.skew import (
    hot_key_condition,
    lookup_join,
    many_to_many_join,
    salt_counts,
    salted_join,
)

ROWS, TASKS = 30_000, 16


@pytest.fixture(scope="module")
def wide(spark):
    """A session with AQE disabled, so that partition coalescing does not hide skew."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": TASKS,
        "spark.sql.adaptive.enabled": "false",
    }
    return new_session_with_conf(spark, {**LARGE_DATA_CONF, **shuffle_conf})


@pytest.fixture(scope="module")
def facts(wide):
    """A skewed fact table: half the rows have key 0, and a sixth have a null key."""
    return wide.range(0, ROWS, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 1000 END AS key",
        "CASE WHEN id % 7001 < 2 THEN id END AS seldom",
    )


def get_max_partition_share(df) -> float:
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def test_detects_hot_keys_including_null(facts):
    assert set(values(facts.filter(hot_key_condition(facts, ["key"])), "key")) == {
        0,
        None,
    }
    assert hot_key_condition(facts, ["id"]) is None


@pytest.fixture(scope="module")
def cluster(spark):
    """A session with as many shuffle partitions as a large cluster uses."""
    conf = {
        "spark.sql.shuffle.partitions": 20_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return new_session_with_conf(spark, conf)


def test_unique_keys_are_not_salted_at_high_partition_counts(cluster):
    assert salt_counts(cluster.range(1_000_000), ["id"]) is None


def test_salt_counts_scale_with_key_frequency_and_add_few_rows(cluster):
    keys_df = cluster.range(1_000_000).toDF("key")
    skewed_df = keys_df.selectExpr(
        "CASE WHEN key % 3 = 0 THEN 0 WHEN key < 9000 THEN 1 ELSE key END key"
    )
    salts_df = keys_df.withColumn("salts", salt_counts(skewed_df, ["key"]))
    salts_by_key = dict(salts_df.filter("salts > 1").collect())
    assert salts_by_key.keys() == {0, 1}
    assert 300 < salts_by_key[0] < 370 and salts_by_key[1] < 10
    assert salts_df.agg(F.sum("salts")).first()[0] < 1_001_000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_native_join(wide, facts, how):
    lookup_df = wide.range(600).selectExpr("int(id % 500) AS key", "id AS label")
    expected_df = facts.join(lookup_df, "key", how)
    assert_same_rows(
        lookup_join(facts, lookup_df, ["key"], how).select(*expected_df.columns),
        expected_df,
    )


def test_lookup_join_spreads_hot_key_across_partitions(wide, facts):
    lookup_df = wide.range(500).toDF("key")
    assert get_max_partition_share(facts.join(lookup_df, "key", "left")) > 0.5
    assert get_max_partition_share(lookup_join(facts, lookup_df, ["key"])) < 0.2


def test_lookup_join_broadcasts_only_small_tables(spark, wide):
    for session, is_broadcast in [(spark, True), (wide, False)]:
        joined_df = lookup_join(session.range(ROWS), session.range(10), ["id"])
        assert (
            "Broadcast" in joined_df._jdf.queryExecution().toString()
        ) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_handles_hot_keys_on_either_or_both_sides(wide, how):
    left = wide.range(60).selectExpr("nullif(id % 6, 5) AS key", "id % 4 AS a")
    right = wide.range(15).selectExpr("nullif(id % 5, 4) AS key", "id % 2 AS b")
    salts = (
        F.expr(f"if(key IS NULL OR key IN {keys}, 7, 1)") for keys in [(0, 1), (1, 2)]
    )
    joined_df = salted_join(left, right, ["key"], how, *salts)
    assert_same_rows(joined_df, left.join(right, "key", how))


def test_left_join_spreads_right_side_hot_key_across_partitions(wide, facts):
    joined_df = many_to_many_join(wide.range(2000).toDF("key"), facts, ["key"], "left")
    assert get_max_partition_share(joined_df) < 0.2


@pytest.mark.parametrize("keys", [["key"], []])
def test_split_window_matches_native_window(facts, keys):
    order_by = [F.desc("id")]
    native_window = Window.partitionBy(*keys).orderBy(*order_by)
    split_window = (
        SplitWindow(keys, order_by, hot_key_condition(facts, keys))
        if keys
        else SplitWindow.over_all(order_by)
    )
    for split_method, native_expr in [
        (split_window.running_sum, F.sum("seldom")),
        (split_window.last_known, F.last("seldom", ignorenulls=True)),
        (split_window.previous, F.lag("seldom")),
    ]:
        actual_df = split_method(facts, result=F.col("seldom"))
        assert_same_rows(
            actual_df, facts.withColumn("result", native_expr.over(native_window))
        )


def test_split_window_spreads_duplicate_rows_across_partitions(facts):
    duplicates_df = facts.select("key")
    window = SplitWindow(["key"], ["key"], hot_key_condition(duplicates_df, ["key"]))
    numbered_df = window.running_sum(duplicates_df, place=F.lit(1)).filter(
        "key = 0 AND place > 0"
    )
    assert sorted(values(numbered_df, "place")) == list(range(1, ROWS // 2 + 1))
    assert get_max_partition_share(numbered_df) < 0.5


def test_rank_rows_matches_row_number_after_task_retries(facts):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    order_by = [F.desc_nulls_first("key"), "id"]
    ranked_df = rank_rows(
        facts.mapInArrow(fail_first_attempt, facts.schema), order_by, "rank"
    )
    assert_same_rows(
        ranked_df,
        facts.withColumn("rank", F.row_number().over(Window.orderBy(*order_by))),
    )
