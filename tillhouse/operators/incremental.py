"""Incremental loading by high-water mark, with an audit of loaded and dropped rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.calendar import timestamp_ntz_literal
from tillhouse.operators.frames import all_not_null
from tillhouse.operators.skew import select_join_keys, lookup_join
from tillhouse.sources.scratch import materialize_if_large

NO_LOOKBACK = timedelta(0)


def filter_after_high_water_mark(
    source: DataFrame,
    target: DataFrame,
    time_column: str,
    lookback: timedelta = NO_LOOKBACK,
) -> DataFrame:
    """Return `source` rows strictly later than the target's maximum `time_column` minus `lookback`.

    If the target has no non-null timestamps, there is no high-water mark and all rows are returned.
    """
    if lookback < NO_LOOKBACK:
        raise ValueError(f"The lookback can't be negative, but is {lookback}")
    (high_water_mark,) = target.agg(F.max(time_column)).first()
    return (
        source
        if high_water_mark is None
        else source.filter(
            F.col(time_column) > timestamp_ntz_literal(high_water_mark) - lookback
        )
    )


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete target rows whose key is in the batch, then insert the entire batch.

    Null keys never match, and duplicate keys within the batch are preserved.
    """
    return lookup_join(target, select_join_keys(batch, keys), keys, "anti").unionByName(
        batch
    )


def incremental_upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    time_column: str,
    lookback: timedelta = NO_LOOKBACK,
) -> DataFrame:
    """Upsert the source rows selected by `filter_after_high_water_mark` into the target."""
    return upsert(
        target,
        filter_after_high_water_mark(source, target, time_column, lookback),
        [key],
    )


def audit_loads(initial: DataFrame, batches: DataFrame) -> DataFrame:
    """Count the rows `incremental_upsert` loads, drops and replaces, and lost sales, per ``load_no``.

    Loads are not replayed. A run always loads its latest row if it is past the high-water mark, so
    each mark is the maximum timestamp of all earlier batches, and an id's stored rows come from
    the last load that accepted it. The `initial` table is treated as a load with a null
    ``load_no``. Each window partition has at most one row per load.
    """
    load_window = Window.orderBy(F.asc_nulls_first("load_no"))
    prior_loads_window = load_window.rowsBetween(Window.unboundedPreceding, -1)
    max_sold_at = F.max("sold_at").alias("newest")
    high_water_marks = materialize_if_large(
        batches.groupBy("load_no")
        .agg(max_sold_at)
        .unionByName(initial.agg(max_sold_at), allowMissingColumns=True)
        .select(
            "load_no", F.max("newest").over(prior_loads_window).alias("high_water_mark")
        )
    )

    high_water_mark = F.col("high_water_mark")
    sold_at = F.col("sold_at")
    count_conditions = {
        "rows_offered": F.lit(True),
        "rows_taken": high_water_mark.isNull() | (sold_at > high_water_mark),
        "rows_undated": high_water_mark.isNotNull() & sold_at.isNull(),
        "rows_tied": sold_at == high_water_mark,
        "rows_late": sold_at < high_water_mark,
    }
    batch_id_counts = (
        lookup_join(
            batches.select("load_no", "sale_id", "sold_at"),
            high_water_marks,
            ["load_no"],
        )
        .groupBy("load_no", "high_water_mark", "sale_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    initial_id_counts = (
        lookup_join(
            initial.select("sale_id"),
            select_join_keys(batches, ["sale_id"]),
            ["sale_id"],
            "semi",
        )
        .groupBy("sale_id")
        .agg(F.count("*").alias("rows_taken"))
    )

    is_loaded = F.col("rows_taken") > 0
    last_loaded_count = F.last(F.when(is_loaded, F.col("rows_taken")), ignorenulls=True)
    load_stats = (
        batch_id_counts.unionByName(initial_id_counts, allowMissingColumns=True)
        .withColumn(
            "before", last_loaded_count.over(prior_loads_window.partitionBy("sale_id"))
        )
        .filter(all_not_null("load_no"))
        .groupBy("load_no", "high_water_mark")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            sum_or_zero(
                F.when(all_not_null("sale_id") & is_loaded, F.col("before"))
            ).alias("replaced"),
            F.count_if(all_not_null("sale_id") & ~is_loaded & F.isnull("before")).alias(
                "sales_lost"
            ),
        )
    )
    cumulative_net_rows = F.sum(F.col("rows_taken") - F.col("replaced")).over(
        load_window
    )
    return load_stats.select(
        "load_no",
        "high_water_mark",
        *count_conditions,
        F.col("replaced").alias("rows_replaced"),
        (initial.agg(F.count("*")).scalar() + cumulative_net_rows).alias("rows_stored"),
        "sales_lost",
    )
