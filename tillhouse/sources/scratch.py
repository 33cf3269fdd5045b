"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.paths import TemporaryFolder

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """A new folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    root = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        root = _create_local_scratch_root()
    folder = TemporaryFolder(spark, root, f"tillhouse-{purpose}")
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@cache
def _create_local_scratch_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tillhouse-')}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this scope on exit, so streams don't accumulate them."""
    tracked_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to a scratch folder and reading it back.

    This truncates the lineage like ``checkpoint()``, but uses Parquet: downstream reads get column
    pruning, and the optimizer sees the actual size when choosing a join strategy.
    """
    return _write_and_read(df, create_scratch_folder(df.sparkSession, "rows"))


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize `df` bucketed by `key`, so joins and aggregations on it avoid a shuffle.

    Each task writes one file per bucket it has data for, so this suits a few large rows per task.
    """
    spark = df.sparkSession
    name = f"tillhouse_scratch_{uuid4().hex}"
    writer = df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
    writer.saveAsTable(
        name, "parquet", path=str(create_scratch_folder(spark, "buckets"))
    )
    try:
        return spark.table(name)
    finally:
        # Bucketing requires a catalog table, but the DataFrame stays bucketed after the drop.
        spark.sql(f"DROP TABLE {name}")


class IterationCheckpointer:
    """Checkpoints each iteration, deleting the previous checkpoint once the new one is written."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize one iteration. DataFrames returned by earlier calls become unreadable."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            df.sparkSession, "pass"
        )
        checkpointed_df = _write_and_read(df, self._folder)
        if previous_folder:
            previous_folder.remove()
        return checkpointed_df


def _write_and_read(df: DataFrame, folder: TemporaryFolder) -> DataFrame:
    df.write.mode("append").parquet(str(folder))
    return df.sparkSession.read.schema(df.schema).parquet(folder.pattern)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto-broadcast join threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it is already broadcastable.

    Use this for results that are reused or whose actual size may allow a broadcast join.
    """
    return df if is_broadcastable(df) else materialize(df)
