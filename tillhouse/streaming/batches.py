"""Write streaming micro-batches to warehouse tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.skew import select_join_keys, lookup_join
from tillhouse.sources.paths import SharedPath
from tillhouse.sources.scratch import scratch_scope, materialize_if_large
from tillhouse.sources.warehouse import StoredTable, TableSpec, Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger settings: run every `interval` (e.g. ``"5 minutes"``), or available-now if unset."""

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def run_stream(writer: DataStreamWriter, folder: SharedPath, pace: Pace) -> None:
    """Run a streaming query until it terminates, checkpointing in the target table's `folder`."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start(
        checkpointLocation=str(folder / "_checkpoint")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


class IdempotentTable(StoredTable):
    """A warehouse table that tracks the last committed batch ID to make writes idempotent.

    After a restart, Spark replays the unfinished batch. Tables that already committed it skip
    the write, so a job can safely update several tables in sequence.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        super().__init__(warehouse, spec)
        self.expose()

    def follow(
        self,
        stream: DataFrame,
        apply_batch: Callable[[DataFrame, int], None],
        pace: Pace,
    ) -> DataFrame:
        """Call `apply_batch` with each micro-batch and its ID, then return this table's rows."""

        def apply_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                apply_batch(batch_df, batch_id)

        writer = stream.writeStream.outputMode("update").foreachBatch(
            apply_with_cleanup
        )
        run_stream(writer, self.folder, pace)
        return self.read()

    def has_batch(self, batch_id: int) -> bool:
        return self.exists and self.notes["batch_id"] >= batch_id

    def rows_like(self, batch_df: DataFrame, *columns: str) -> DataFrame:
        """Return the stored rows that match `batch_df` on `columns` (default: the table key)."""
        keys = columns or self.spec.key
        return materialize_if_large(
            lookup_join(self.read(), select_join_keys(batch_df, keys), keys, "semi")
        )

    def write_batch(
        self, batch_id: int, df: DataFrame, replacing: DataFrame | Column | None = None
    ) -> None:
        """Write `df` with `append`, unless this batch has already been committed."""
        if not self.has_batch(batch_id):
            self.append(df, replacing, batch_id=batch_id)


class AppendOnlyStateStore(IdempotentTable):
    """Append-only streaming state, queried by the date column named by `day`.

    Each batch is sorted by date, so reads can use Parquet statistics to skip other dates.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec, day: str):
        super().__init__(warehouse, spec)
        self._day = day

    def record(self, batch_id: int, df: DataFrame) -> None:
        self.write_batch(batch_id, df.sortWithinPartitions(self._day))

    def days_of(self, df: DataFrame) -> Column:
        """Return a filter for the dates in `df`. Dates are low-cardinality, so safe to collect."""
        days = [day for (day,) in df.select(self._day).distinct().collect()]
        return F.col(self._day).isin(days)
