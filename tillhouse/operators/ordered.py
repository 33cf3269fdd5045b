"""Ranking and running aggregates that avoid sorting a whole table or hot key in a single task.

Spark processes each window partition in one task. Here, large groups are range-partitioned by
sort order instead, and each range is seeded with a one-row aggregate of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

Order = Sequence[Column | str]

_RANGE = "_range"
_POSITION = "_position"
_ORIGIN = "_origin"
_IS_CARRY = "_is_carry"
_THROUGH_THIS_ROW = Window.currentRow
_BEFORE_THIS_ROW = -1


def rank_rows(rows: DataFrame, order: Order, rank_column: str) -> DataFrame:
    """Add a global 1-based row number by `order` as `rank_column`, using a single shuffle."""
    partitioned = _range_partition(rows, order)
    # Collects only one row per shuffle partition.
    partition_stats = (
        partitioned.groupBy(_RANGE).agg(F.min(_POSITION), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_rank = 1
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = next_rank - first_position
        next_rank += row_count
    rank = F.col(_POSITION) + F.get(F.lit(offsets), _RANGE)
    return partitioned.select(*rows.columns, rank.alias(rank_column))


def top_n_rows(rows: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the top `limit` rows by `order` with ``line_no``. Each task emits only its local top N."""
    return with_line_numbers(rows.orderBy(*order).limit(limit), order)


def with_line_numbers(report: DataFrame, order: Order) -> DataFrame:
    """Prepend a ``line_no`` column. Use only for reports that stay small regardless of input size."""
    return report.select(
        F.row_number().over(Window.orderBy(*order)).alias("line_no"), "*"
    )


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of `order_columns` per key, with nulls sorting lowest."""
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*order_columns)).alias("best"))
        .select(*keys, "best.*")
    )


@dataclass(frozen=True, eq=False)
class SplitWindow:
    """Like ``Window.partitionBy(keys).orderBy(order)``, but splits hot keys across tasks.

    Hot keys are selected by `is_hot`, typically built with `hot_key_condition`.
    """

    keys: Sequence[str]
    order: Order
    is_hot: Column | None

    @classmethod
    def over_all(cls, order: Order) -> SplitWindow:
        """Create a global window that treats all rows as one group."""
        return cls([], order, is_hot=F.lit(True))

    def running_sum(self, rows: DataFrame, **columns: Column) -> DataFrame:
        """Add the cumulative sum of each column within its group."""
        return self._scan(rows, columns, F.sum, F.sum, _THROUGH_THIS_ROW)

    def last_known(self, rows: DataFrame, **columns: Column) -> DataFrame:
        """Add each column, forward-filled with the last non-null value in its group."""
        return self._scan(
            rows,
            columns,
            lambda name: F.last(name, ignorenulls=True),
            lambda name: F.max_by(name, F.when(F.isnotnull(name), F.col(_POSITION))),
            _THROUGH_THIS_ROW,
        )

    def previous(self, rows: DataFrame, **columns: Column) -> DataFrame:
        """Add each column, lagged by one row within its group (null for the first row)."""
        return self._scan(
            rows,
            columns,
            F.last,
            lambda name: F.max_by(name, _POSITION),
            _BEFORE_THIS_ROW,
        )

    def _scan(
        self,
        rows: DataFrame,
        columns: Mapping[str, Column],
        window_agg: Callable[[str], Column],
        range_agg: Callable[[str], Column],
        frame_end: int,
    ) -> DataFrame:
        """Apply `window_agg` over an expanding frame; `range_agg` is its per-range equivalent."""

        def apply_window(
            df: DataFrame, partition_keys: Sequence[str], order: Order, end: int
        ) -> DataFrame:
            window = Window.partitionBy(*partition_keys).orderBy(*order)
            frame = window.rowsBetween(Window.unboundedPreceding, end)
            return df.withColumns(
                {name: window_agg(name).over(frame) for name in columns}
            )

        rows = rows.withColumns(dict(columns))
        if self.is_hot is None:
            return apply_window(rows, self.keys, self.order, frame_end)

        hot_rows = _range_partition(rows.filter(self.is_hot), [*self.keys, *self.order])
        range_summaries = hot_rows.groupBy(*self.keys, _RANGE).agg(
            *(range_agg(n).alias(n) for n in columns)
        )
        carry_rows = apply_window(
            range_summaries, self.keys, [_RANGE], _BEFORE_THIS_ROW
        )
        combined = (
            rows.filter(~self.is_hot)
            .unionByName(hot_rows.drop(_POSITION), allowMissingColumns=True)
            .unionByName(
                carry_rows.withColumn(_IS_CARRY, F.lit(True)), allowMissingColumns=True
            )
        )
        carry_first_order = [F.desc_nulls_last(_IS_CARRY), *self.order]
        windowed = apply_window(
            combined, [*self.keys, _RANGE], carry_first_order, frame_end
        )
        return windowed.filter(F.isnull(_IS_CARRY)).select(*rows.columns)


def _range_partition(rows: DataFrame, order: Order) -> DataFrame:
    """Sort rows into balanced range partitions, adding each row's partition id and position.

    The result is materialized because Spark resamples the range boundaries whenever it replans the
    sort. Ties are broken by input partition id so that heavily duplicated values can also be split.
    """
    return materialize(
        rows.withColumn(_ORIGIN, F.spark_partition_id())
        .repartitionByRange(*order, _ORIGIN)
        .sortWithinPartitions(*order)
        .drop(_ORIGIN)
        .withColumns(
            {_RANGE: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        )
    )
