"""Salted joins for skewed data, where one key, such as the walk-in account, dominates a table.

Spark's adaptive skew handling only splits a join whose two sides both come directly from a
shuffle, and never the right side of a left join, so hot keys are detected and salted explicitly.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import all_not_null
from tillhouse.sources.scratch import is_broadcastable, materialize

# Keys with at most this many rows are never salted, regardless of the number of tasks.
MIN_TASK_ROWS_SETTING = "spark.tillhouse.minRowsPerTask"
MIN_TASK_ROWS = 1000

_LEFT_SALT = "_left_salt"
_RIGHT_SALT = "_right_salt"
_MATCHED = "_matched"

# Fraction of rows sampled to detect hot keys. It affects partitioning only, never results.
_SAMPLE_FRACTION = 0.02


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a column with the number of salts for each row's key, or None if no key needs salting.

    A key gets one salt per half shuffle partition that it fills, or one per `MIN_TASK_ROWS` rows if
    that is fewer, so the total number of salts is a small multiple of the partition count.
    Null is treated as a key. The column also applies to any DataFrame derived from `df` that has
    the `keys`, so detect hot keys on a stored table, where they are cheap to read.
    """
    if is_broadcastable(df):
        return None
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    key_counts = (
        df.sample(_SAMPLE_FRACTION, seed=0).groupBy(key_hash.alias("key")).count()
    )
    min_rows = int(df.sparkSession.conf.get(MIN_TASK_ROWS_SETTING, str(MIN_TASK_ROWS)))
    half_partition = key_counts.agg(F.sum("count")).scalar() / (
        2 * shuffle_partitions(df)
    )
    num_salts = F.ceil(
        F.col("count") / F.greatest(half_partition, F.lit(min_rows * _SAMPLE_FRACTION))
    )
    hot_keys = dict(key_counts.filter(num_salts > 1).select("key", num_salts).collect())
    if not hot_keys:
        return None
    salts_by_key = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    return F.when(key_hash.isin(list(hot_keys)), salts_by_key[key_hash]).otherwise(1)


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys found by `salt_counts`, or None if there are none."""
    num_salts = salt_counts(df, keys)
    return None if num_salts is None else num_salts > 1


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_salts: Column | None = None,
    right_salts: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting each side's keys by its `salt_counts`.

    The left columns come first. `right_salts` is for inner and left joins only, and every key that
    it salts must exist in `right`.
    """
    join_keys = list(keys)
    output_columns = left.columns
    if how not in ("semi", "anti"):
        output_columns = [
            *output_columns,
            *(name for name in right.columns if name not in keys),
        ]
    if left_salts is not None:
        left, right = _add_salt(left, right, keys, left_salts, _LEFT_SALT)
        join_keys.append(_LEFT_SALT)
    if right_salts is None:
        return left.join(right, join_keys, how).select(*output_columns)

    right = right.withColumn(_MATCHED, F.lit(True))
    right, left = _add_salt(right, left, keys, right_salts, _RIGHT_SALT)
    is_replicated = (right_salts > 1) & all_not_null(*keys)
    # Drop unmatched replicas of a left row, since that row matches under other salt values.
    joined = left.join(right, [*join_keys, _RIGHT_SALT], how).filter(
        ~is_replicated | F.col(_MATCHED)
    )
    return joined.select(*output_columns)


def _add_salt(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    num_salts: Column,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each `skewed_df` row and replicate `other_df` rows for each of their salts."""
    # Salts must be deterministic across task retries, which rules out random numbers and float
    # sums; maps and variants are not hashable. The input partition ID separates identical rows.
    excluded_types = re.compile(r"\b(float|double|map|variant)\b")
    hash_columns = [
        column for column, dtype in skewed_df.dtypes if not excluded_types.search(dtype)
    ]
    salt = F.pmod(F.hash(*hash_columns, F.spark_partition_id()), num_salts)
    all_salts = F.sequence(
        F.lit(0), F.when(all_not_null(*keys), num_salts - 1).otherwise(0)
    )
    return (
        skewed_df.withColumn(salt_column, F.when(num_salts > 1, salt).otherwise(0)),
        other_df.withColumn(salt_column, F.explode(all_salts)),
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `lookup_df`, which has at most a few rows per key, to a possibly skewed `fact_df`.

    A small lookup table is left for Spark to broadcast, which avoids shuffling the facts; pass a
    computed one through `materialize_if_large` so that its actual size is used. Otherwise hot keys
    are salted. Pass `skewed_like` to detect them there if `fact_df` is expensive to compute.
    """
    if is_broadcastable(lookup_df):
        return salted_join(fact_df, lookup_df, keys, how)
    num_salts = salt_counts(fact_df if skewed_like is None else skewed_like, keys)
    return salted_join(fact_df, lookup_df, keys, how, num_salts)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join where either side may have any number of rows per key."""
    if is_broadcastable(right):
        return salted_join(left, right, keys, how)
    return salted_join(
        left, right, keys, how, salt_counts(left, keys), salt_counts(right, keys)
    )


def select_join_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the keys for a semi or anti `lookup_join`, deduplicating them unless broadcastable."""
    keys_df = df.select(*keys)
    return keys_df if is_broadcastable(keys_df) else materialize(keys_df.distinct())
