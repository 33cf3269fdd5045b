"""Parquet tables with atomic commits, so they stay readable while being rewritten.

Overwriting Parquet in place deletes the old data before the new data is committed. Instead, each
write is staged in a new folder and committed by replacing the table's manifest file. A job that
fails before the commit leaves the table unchanged. Each table assumes a single writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import JobError
from tillhouse.session import run_concurrently
from tillhouse.sources.paths import SharedPath, quoted
from tillhouse.sources.scratch import is_broadcastable, create_scratch_folder

log = logging.getLogger(__name__)

# Batch number stored with every row and delete key of an appended batch.
_BATCH_COLUMN = "_batch"
# Boolean partition columns that split a single write into two folders.
_IS_KEY, _ASIDE = "is_replaced_key", "goes_aside"


class MissingTableError(JobError):
    """A required warehouse table has not been built."""


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table's name, upsert `key` and partition columns.

    An `internal` table holds a job's private state and is not registered in the catalog.
    """

    namespace: str
    name: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    internal: bool = False

    def __str__(self) -> str:
        return f"{self.namespace}.{self.name}"


@dataclass(frozen=True)
class TableManifest:
    """Metadata for one version of a table.

    `folders` lists the last full write, followed by the batches appended since. `key_folders` hold
    the delete keys, which identify the rows those batches replace. `writes` is the version number,
    and `notes` holds job progress metadata that is committed with the data.
    """

    writes: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    folders: Sequence[str] = ()
    key_folders: Sequence[str] = ()
    notes: dict[str, Any] = field(default_factory=dict)


class Warehouse:
    """A folder of namespaces whose tables are registered in the catalog as ``namespace.name``.

    Without a `root`, tables are written to a scratch folder and are not registered, so that
    a trial run can never replace a production table's view.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            SharedPath(spark, root)
            if root
            else create_scratch_folder(spark, "warehouse")
        )
        self._in_catalog = bool(root)

    def table(self, spec: TableSpec) -> StoredTable:
        return StoredTable(self, spec)

    def resume(self, spec: TableSpec) -> StoredTable:
        """Open a table for writing and refresh its view, in case a job failed before doing so."""
        table = self.table(spec)
        table.expose()
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def publish(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored result."""
        table = self.table(spec)
        table.replace(rows)
        return table.read()

    def publish_together(
        self, data_by_spec: Mapping[TableSpec, DataFrame | Callable[[], DataFrame]]
    ) -> list[DataFrame]:
        """Stage several tables concurrently, then commit them in order once all are written.

        Pass a callable for any DataFrame whose construction triggers Spark jobs.
        """

        def stage(table: StoredTable) -> TableManifest:
            df_or_factory = data_by_spec[table.spec]
            return table.stage(
                df_or_factory() if callable(df_or_factory) else df_or_factory
            )

        tables = [self.table(spec) for spec in data_by_spec]
        manifests = run_concurrently(
            self.spark, (partial(stage, table) for table in tables)
        )
        for table, manifest in zip(tables, manifests, strict=True):
            table.commit(manifest)
        return [table.read() for table in tables]

    def publish_split(
        self,
        rows: DataFrame,
        main_spec: TableSpec,
        side_spec: TableSpec,
        side_condition: str,
    ) -> list[DataFrame]:
        """Split `rows` into two tables in one pass, staging both before committing either.

        Rows matching the SQL `side_condition` go to the side table. Only those rows are written
        twice, so they should be the minority.
        """
        main_table = self.table(main_spec)
        side_table = self.table(side_spec)
        flagged_df = rows.withColumn(_ASIDE, F.expr(side_condition).eqNullSafe(True))
        staged = self.table(replace(main_spec, partition_by=(_ASIDE,))).stage(
            flagged_df
        )
        side_manifest = side_table.stage(
            main_table.read(staged).filter(_ASIDE).drop(_ASIDE)
        )
        main_manifest = replace(
            staged, folders=main_table.existing(f"{staged.folders[0]}/{_ASIDE}=false")
        )
        main_manifest = (
            main_manifest if main_manifest.folders else main_table.stage(rows.limit(0))
        )
        main_table.commit(replace(main_manifest, schema=side_manifest.schema))
        side_table.commit(side_manifest)
        return [main_table.read(), side_table.read()]

    def expose(self, spec: TableSpec, schema: StructType, source: str) -> None:
        """Create or replace the view for `spec`, selecting `schema` from the SQL `source`."""
        if spec.internal or not self._in_catalog:
            return
        namespace = quoted(spec.namespace)
        name = quoted(spec.name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.{name} AS SELECT {_build_typed_select_list(schema)} FROM {source}"
        )


class StoredTable:
    """A `Warehouse` table, pinned to the version that this instance opened or last wrote."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.warehouse = warehouse
        self.spec = spec
        self.folder = warehouse.root / f"{spec.namespace}/{spec.name}"
        self._pointer_file = self.folder / "_current"
        manifest_json = (
            self._pointer_file.read_text() if self._pointer_file.exists() else "{}"
        )
        self.pointer = TableManifest(**json.loads(manifest_json))

    @property
    def exists(self) -> bool:
        return self.pointer.writes > 0

    @property
    def notes(self) -> dict[str, Any]:
        return self.pointer.notes

    def require(self) -> TableManifest:
        """Return the manifest, or raise `MissingTableError` if the table has not been built."""
        if not self.exists:
            raise MissingTableError(
                f"Table {self.spec} has not been built in {self.folder}"
            )
        return self.pointer

    def read(self, manifest: TableManifest | None = None) -> DataFrame:
        """Read the base data and appended batches, excluding rows replaced by a later batch."""
        manifest = manifest or self.require()
        schema, (base, *batches) = (
            StructType.fromJson(manifest.schema),
            manifest.folders,
        )

        def scan(read_schema: StructType, folders: Sequence[str]) -> DataFrame:
            paths = (f"{self.folder.pattern}/{name}" for name in folders)
            return self.warehouse.spark.read.schema(read_schema).parquet(*paths)

        df = scan(schema, [base])
        batch_schema = StructType(schema.fields[:]).add(_BATCH_COLUMN, "integer")
        if batches or manifest.key_folders:
            df = df.withColumn(_BATCH_COLUMN, F.lit(0))
        if batches:
            df = df.unionByName(scan(batch_schema, batches))
        if manifest.key_folders:
            delete_keys_df = scan(batch_schema, manifest.key_folders).alias("later")
            df = df.alias("stored").join(
                delete_keys_df, F.expr(self._is_replaced), "anti"
            )
        return df.select(*schema.names)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        self.commit(self.stage(rows, **notes))

    def append(
        self, rows: DataFrame, replacing: DataFrame | Column | None = None, **notes: Any
    ) -> None:
        """Append or upsert `rows`, replacing existing rows whose key is in `replacing`.

        `replacing` is a DataFrame of keys or a condition on `rows`; with a condition, `rows` is
        computed only once. Only the new rows and delete keys are written, regardless of table size.
        """
        if not self.exists:
            self.replace(rows, **notes)
            return
        current = self.pointer
        batch_df = rows.withColumn(_IS_KEY, F.lit(False))
        if isinstance(replacing, Column):
            key_flags = F.when(replacing, F.lit([False, True])).otherwise(
                F.lit([False])
            )
            batch_df = rows.withColumn(_IS_KEY, F.explode(key_flags))
        elif replacing is not None:
            keys_df = (
                replacing.select(*self.spec.key)
                .distinct()
                .withColumn(_IS_KEY, F.lit(True))
            )
            batch_df = batch_df.unionByName(keys_df, allowMissingColumns=True)
        # Store delete keys in their own folder so Spark sees their size and can broadcast them.
        name = self._write(
            batch_df.withColumn(_BATCH_COLUMN, F.lit(current.writes + 1)), [_IS_KEY]
        )
        added, replaced = (
            self.existing(f"{name}/{_IS_KEY}={flag}") for flag in ("false", "true")
        )
        folders = [*current.folders, *added]
        key_folders = [*current.key_folders, *replaced]
        self.commit(
            TableManifest(
                current.writes + 1, current.schema, folders, key_folders, notes
            )
        )

    def existing(self, *folders: str) -> list[str]:
        """Return the `folders` that exist; Spark doesn't create folders for empty partitions."""
        return [name for name in folders if (self.folder / name).exists()]

    def fold(self) -> None:
        """Compact the table and its batches into one folder, preserving data, version and notes."""
        self.commit(
            replace(self.stage(self.read(), **self.notes), writes=self.pointer.writes)
        )

    def stage(self, rows: DataFrame, **notes: Any) -> TableManifest:
        """Write `rows` to a folder not yet visible to readers and return the manifest to commit."""
        folder = self._write(rows, self.spec.partition_by)
        schema = rows.schema.toNullable().jsonValue()
        return TableManifest(self.pointer.writes + 1, schema, [folder], notes=notes)

    def commit(self, manifest: TableManifest) -> None:
        """Atomically replace the manifest, then refresh the catalog view."""
        self._pointer_file.replace_text(json.dumps(asdict(manifest)))
        self.pointer = manifest
        log.info("Stored %s in %s", self.spec, manifest.folders[-1])
        self.expose()

    def expose(self) -> None:
        """Create or replace the catalog view so it returns the same rows as `read`."""
        if not self.exists:
            return
        schema, (base, *batches) = (
            StructType.fromJson(self.pointer.schema),
            self.pointer.folders,
        )

        def to_table_ref(folders: Sequence[str]) -> str:
            folder_glob = f"{{{','.join(folders)}}}" if len(folders) > 1 else folders[0]
            return f"parquet.{quoted(f'{self.folder.pattern}/{folder_glob}')}"

        query = f"SELECT {_build_typed_select_list(schema)}, 0 AS {_BATCH_COLUMN} FROM {to_table_ref([base])}"
        if batches:
            query += f" UNION ALL SELECT {_build_typed_select_list(schema)}, {_BATCH_COLUMN} FROM {to_table_ref(batches)}"
        source = f"({query}) stored"
        if self.pointer.key_folders:
            source += f" ANTI JOIN {to_table_ref(self.pointer.key_folders)} later ON {self._is_replaced}"
        self.warehouse.expose(self.spec, schema, source)

    @property
    def _is_replaced(self) -> str:
        key_conditions = (f"stored.{name} = later.{name}" for name in self.spec.key)
        return " AND ".join(
            [*key_conditions, f"later.{_BATCH_COLUMN} > stored.{_BATCH_COLUMN}"]
        )

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        name = f"{self.pointer.writes + 1:06d}-{uuid4().hex[:12]}"
        target = self.folder / name
        # Repartition small inputs so each task doesn't write a tiny file to every partition.
        output_df = (
            rows.repartition(*partition_by)
            if partition_by and is_broadcastable(rows)
            else rows
        )
        output_df.write.parquet(str(target), partitionBy=list(partition_by))
        if partition_by and not target.is_partitioned():
            # The input was empty, but the view needs a file to infer its schema from.
            rows.limit(0).write.parquet(str(target), mode="append")
        return name


def _build_typed_select_list(schema: StructType) -> str:
    """Build a SELECT list with explicit casts, since Spark would infer partition column types."""
    casts = ((quoted(column.name), column.dataType.simpleString()) for column in schema)
    return ", ".join(
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in casts
    )
