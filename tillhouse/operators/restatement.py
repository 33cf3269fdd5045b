"""Backfill late-arriving rows and corrections missed by high-water mark incremental loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.operators.frames import all_not_null
from tillhouse.operators.skew import select_join_keys, lookup_join
from tillhouse.sources.scratch import materialize, materialize_if_large

_SALE_KEY = ["sale_id"]


def find_missed_rows(
    stored: DataFrame, initial: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Return the rows to upsert so that `stored` has the latest version of every sale.

    Includes the rows from each sale's latest ``load_no`` in `arrivals`, unless they exactly match
    the stored rows. Rows with a null id are returned once per copy received but not stored.
    """
    latest_loads = materialize_if_large(
        arrivals.groupBy(*_SALE_KEY).agg(F.max("load_no").alias("load_no"))
    )
    has_null_id = F.isnull("sale_id")
    expected = (
        lookup_join(arrivals, latest_loads, latest_loads.columns, "semi")
        .unionByName(arrivals.filter(has_null_id))
        .drop("load_no")
        .unionByName(initial.filter(has_null_id))
    )
    actual = lookup_join(stored, latest_loads, _SALE_KEY, "semi").unionByName(
        stored.filter(has_null_id)
    )
    counts = materialize(
        expected.withColumn("is_wanted", F.lit(True))
        .unionByName(actual, allowMissingColumns=True)
        .groupBy(*stored.columns)
        .agg(
            F.count("is_wanted").alias("wanted"),
            F.count_if(F.isnull("is_wanted")).alias("held"),
        )
    )
    changed_ids = select_join_keys(
        counts.filter(F.col("wanted") != F.col("held")), _SALE_KEY
    )
    null_id_rows = counts.filter(has_null_id).withColumn(
        "wanted", F.col("wanted") - F.col("held")
    )
    return _replicate_rows(
        lookup_join(counts, changed_ids, _SALE_KEY, "semi").unionByName(null_id_rows),
        "wanted",
    ).select(*stored.columns)


def _replicate_rows(
    df: DataFrame, count_column: str, chunk_size: int = 10_000
) -> DataFrame:
    """Repeat each row `count_column` times, chunking large counts to spread them across tasks."""
    chunks = F.explode(F.sequence(count_column, F.lit(1), F.lit(-chunk_size)))
    chunked = (
        df.filter(F.col(count_column) > 0)
        .withColumn(count_column, chunks)
        .repartition(*df.columns)
    )
    return chunked.withColumn(
        count_column,
        F.explode(F.sequence(F.lit(1), F.least(count_column, F.lit(chunk_size)))),
    )


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two silver sales snapshots by date: row counts, revenue and recovered sales."""
    snapshots = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True))
    )
    is_after = F.col("is_after")
    revenue = F.col("revenue")
    ids = (
        snapshots.filter(all_not_null(*_SALE_KEY))
        .groupBy(*_SALE_KEY)
        .agg(F.bool_and(is_after).alias("is_new"))
    )
    new_ids = materialize_if_large(ids.filter("is_new"))
    recovered = lookup_join(
        after.select(*_SALE_KEY, "sale_date"), new_ids, _SALE_KEY, "semi"
    ).distinct()
    return (
        snapshots.select("sale_date", revenue, is_after)
        .unionByName(recovered, allowMissingColumns=True)
        .groupBy("sale_date")
        .agg(
            F.count_if(~is_after).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
            sum_or_zero(F.when(~is_after, revenue)).alias("revenue_before"),
            sum_or_zero(F.when(is_after, revenue)).alias("revenue_after"),
            F.count("sale_id").alias("sales_recovered"),
        )
    )
