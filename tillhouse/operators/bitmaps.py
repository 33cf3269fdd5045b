"""Exact id sets stored as bitmaps, with one 64-bit word per 64 consecutive ids.

Sale ids are sequential, so an hour's ids fit in few words and counting them shuffles far less
data than ``count_distinct``. Sparse ids and string ids take one word each.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tillhouse.functions.amounts import zero_if_null
from tillhouse.operators.frames import all_not_null
from tillhouse.operators.skew import select_join_keys, lookup_join
from tillhouse.sources.scratch import (
    get_broadcast_threshold,
    is_broadcastable,
    materialize,
)

# Broadcast bitmaps of up to this many words (32 MB of raw values). Larger ones use a shuffle join.
_MAX_BROADCAST_WORDS = 2_000_000

_WORD, _BITS = "_word", "_bits"


def _is_integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)


def _word_and_bit(df: DataFrame, column: str) -> tuple[Column, Column]:
    if _is_integral(df, column):
        return F.shiftright(column, 6), F.expr(f"shiftleft(1L, int({column} & 63))")
    return F.col(column), F.lit(1).cast("long")


def build_id_bitmaps(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build a bitmap of the non-null ids per key, as rows of ``word`` and ``bits``."""
    word, bit = _word_and_bit(df, column)
    grouped = df.filter(all_not_null(column)).groupBy(*keys, word.alias("word"))
    return grouped.agg(F.bit_or(bit).alias("bits"))


def count_distinct_ids(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Count distinct non-null ids per key as `output_col`, omitting keys that have none."""
    bitmaps = build_id_bitmaps(df, keys, column)
    return bitmaps.groupBy(*keys).agg(F.sum(F.bit_count("bits")).alias(output_col))


def count_distinct_labels(df: DataFrame, column: str) -> Column:
    """Return an aggregate that counts distinct non-null labels in `df` or any subset of its rows.

    Up to 64 labels are encoded as one bit each, avoiding the extra shuffle of ``count_distinct``.
    """
    if is_broadcastable(df) or df.schema[column].dataType != StringType():
        return F.count_distinct(column)
    # Cast to binary so invalid Unicode survives the round trip through Python.
    label = F.col(column).cast("binary")
    labels = df.filter(all_not_null(column)).select(label).distinct().take(65)
    if not 0 < len(labels) <= 64:
        return F.count_distinct(column)
    bits = (
        F.when(label == text, F.expr(f"shiftleft(1L, {n})"))
        for n, (text,) in enumerate(labels)
    )
    return zero_if_null(F.bit_count(F.bit_or(F.coalesce(*bits)))).cast("long")


def subtract_bitmaps(
    bitmaps: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove the ids in `existing` from `bitmaps`. `existing` may have multiple rows per word."""
    join_keys = [*keys, "word"]
    matched = lookup_join(existing, bitmaps.select(*join_keys), join_keys, "semi")
    merged = matched.groupBy(*join_keys).agg(F.bit_or("bits").alias("old"))
    new_bits = F.col("bits").bitwiseAND(F.bitwise_not(zero_if_null("old")))
    return (
        bitmaps.join(merged, join_keys, "left")
        .select(*join_keys, new_bits.alias("bits"))
        .filter("bits <> 0")
    )


def bitmap_semi_join(df: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Semi-join `df` to `other` on `column`, using bitmaps to fit more ids into a broadcast."""
    if is_broadcastable(other.select(column)) or _is_integral(
        df, column
    ) != _is_integral(other, column):
        return lookup_join(df, select_join_keys(other, [column]), [column], "semi")
    return _filter_by_bitmaps(df, column, build_id_bitmaps(other, [], column))


def find_duplicate_candidates(df: DataFrame, column: str) -> DataFrame:
    """Return all rows with a duplicate non-null id, possibly with false positives.

    Ids that cancel out under XOR occur at least twice. If one extra row for each accounts for the
    word's row count, no other id is duplicated. Otherwise all ids in the word are candidates.
    """
    word, bit = _word_and_bit(df, column)
    word_stats = (
        df.filter(all_not_null(column))
        .groupBy(word.alias("word"))
        .agg(
            F.bit_or(bit).alias("bits"),
            F.bit_xor(bit).alias("odd"),
            F.count("*").alias("rows"),
        )
    )
    even_bits = F.col("bits").bitwiseXOR(F.col("odd"))
    extra_rows = F.col("rows") - F.bit_count("bits")
    candidate_bits = F.when(extra_rows == F.bit_count(even_bits), even_bits).otherwise(
        F.col("bits")
    )
    return _filter_by_bitmaps(
        df, column, word_stats.filter(extra_rows > 0).select("word", candidate_bits)
    )


def _filter_by_bitmaps(df: DataFrame, column: str, bitmaps: DataFrame) -> DataFrame:
    """Keep the rows whose id is set in `bitmaps`, which must have one row per word."""
    word, bit = _word_and_bit(df, column)
    facts = df.filter(all_not_null(column)).withColumn(_WORD, word)
    lookup = materialize(bitmaps.toDF(_WORD, _BITS))
    can_broadcast = (
        _is_integral(df, column) and get_broadcast_threshold(df.sparkSession) > 0
    )
    if can_broadcast and lookup.count() <= _MAX_BROADCAST_WORDS:
        joined = facts.join(F.broadcast(lookup), _WORD)
    else:
        joined = lookup_join(facts, lookup, [_WORD], "inner")
    return joined.filter(F.col(_BITS).bitwiseAND(bit) != 0).select(*df.columns)
