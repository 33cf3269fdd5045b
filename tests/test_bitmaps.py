"""Tests for bitmap-encoded id sets, checked against plain distinct counts and joins."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LOW_BROADCAST_THRESHOLD_CONF,
    assert_same_rows,
    count_shuffled_rows,
    new_session_with_conf,
)
from tillhouse.operators.bitmaps import (
    count_distinct_ids,
    count_distinct_labels,
    build_id_bitmaps,
    find_duplicate_candidates,
    bitmap_semi_join,
    subtract_bitmaps,
)
from tillhouse.operators.frames import create_local_df

IDS = [*range(-70, 130), 63, 64, -(2**63), 2**63 - 1, 2**32, None]


@pytest.fixture(params=["long", "string"])
def rows(request, spark):
    keyed_ids = [
        *((0, value) for value in IDS),
        *((1, value) for value in IDS[::7]),
        (None, 5),
    ]
    df = create_local_df(spark, keyed_ids, "key int, id long")
    return df.withColumn("id", F.col("id").cast(request.param))


def test_counts_are_exact_across_word_boundaries_and_signs(rows):
    expected_df = rows.groupBy("key").agg(F.count_distinct("id"))
    assert_same_rows(count_distinct_ids(rows, ["key"], "id", "ids"), expected_df)


def test_subtraction_handles_overlapping_bitmaps(rows):
    def build_bitmaps(condition):
        return build_id_bitmaps(
            rows.filter(f"key IS NOT NULL AND {condition}"), ["key"], "id"
        )

    existing_df = build_bitmaps("id % 3 = 0").union(build_bitmaps("id % 5 = 0"))
    new_df = subtract_bitmaps(build_bitmaps("id < 100"), existing_df, ["key"])
    assert_same_rows(new_df, build_bitmaps("id < 100 AND id % 3 <> 0 AND id % 5 <> 0"))


@pytest.mark.parametrize("kind", ["long", "string"])
def test_duplicate_candidates_include_all_duplicates(large, kind):
    id_counts = {
        -(2**63): 2,
        -1: 3,
        0: 2,
        1: 1,
        63: 2,
        64: 4,
        65: 3,
        200: 1,
        2**63 - 1: 5,
        None: 2,
    }
    ids = [(value,) for value, count in id_counts.items() for _ in range(count)]
    df = create_local_df(large, ids, "id long").select(F.col("id").cast(kind))
    assert_same_rows(
        find_duplicate_candidates(df, "id"), df.filter("id NOT IN (1, 200)")
    )


@pytest.mark.parametrize(
    "kinds", [("long", "long"), ("string", "string"), ("long", "string")]
)
def test_bitmap_semi_join_matches_native_semi_join(large, kinds):
    left_df, right_df = (
        create_local_df(large, zip(ids), "id long").select(F.col("id").cast(dtype))
        for ids, dtype in zip([IDS, [*IDS[::3], 63, 63, -(2**63), 999, None]], kinds)
    )
    assert_same_rows(
        bitmap_semi_join(left_df, right_df, "id"), left_df.join(right_df, "id", "semi")
    )


def test_bitmap_semi_join_avoids_shuffle_with_many_ids(spark):
    session = new_session_with_conf(spark, LOW_BROADCAST_THRESHOLD_CONF)
    matched_df = bitmap_semi_join(
        session.range(20_000), session.range(19_000, 25_000), "id"
    )
    assert (count_shuffled_rows(matched_df), matched_df.count()) == (0, 1000)


@pytest.mark.parametrize("labels", [0, 1, 64, 65])
def test_label_counts_are_exact_within_and_beyond_bitmask_capacity(large, labels):
    # The synthetic labels consist of bytes that are not valid UTF-8.
    label_expr = (
        f"if(id < {2 * labels}, string(unhex(hex(128 + id div 2))), NULL) AS label"
    )
    df = large.range(300).selectExpr("id div 129 AS key", label_expr)
    counts_df = df.groupBy("key").agg(count_distinct_labels(df, "label"))
    assert_same_rows(counts_df, [(0, labels), (1, int(labels > 64)), (2, 0)])
