"""Readers for the data lake, where each source table is a ``<name>.parquet`` file or folder."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.errors import JobError
from tillhouse.sources.paths import SharedPath, quoted
from tillhouse.sources.schemas import (
    CORE_SOURCES,
    ID,
    INTEGER,
    PRICE,
    TEXT,
    TIME,
    Source,
)

# Per-type sentinels, far outside the range of real data, used as defaults for missing columns.
_NULL_SENTINELS = {
    ID: "-9223372036854775783L",
    INTEGER: "-2147483629",
    PRICE: "-9999999999999937.17BD",
    TEXT: "'\U0010ffff absent'",
    TIME: "TIMESTAMP_NTZ '0007-07-07 07:07:07.000007'",
}


class SourceError(JobError):
    """A lake table doesn't exist or is missing a declared column."""


class Lake:
    """Reads source tables from any location Spark supports, such as ``s3a://bucket/shop``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self._schemas: dict[Source, StructType] = {}

    def location(self, source: Source) -> SharedPath:
        path = self.root / f"{source.name}.parquet"
        if not path.exists():
            raise SourceError(
                f"The lake has no table {source.name}: {path} doesn't exist"
            )
        return path

    def read(self, source: Source) -> DataFrame:
        """Read only the table's declared columns, in schema order."""
        return self._scan(source, self._checked_schema(source)).select(*source.columns)

    def as_sql(self, source: Source) -> str:
        """Return a table reference for use in a view's ``FROM`` clause."""
        path = self.location(source)
        options = "" if path.is_partitioned() else " WITH (recursiveFileLookup TRUE)"
        return f"parquet.{quoted(path.pattern)}{options}"

    def stream(self, source: Source, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        reader = self.spark.readStream.schema(self._checked_schema(source))
        # By default, Spark ignores files modified more than a week before the newest one.
        reader = reader.option("maxFileAge", "36500d").options(**self._layout(source))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream requires a folder or a glob; a glob also supports single-file tables.
        return reader.parquet(self._glob([source])).select(*source.columns)

    def files(self, sources: Sequence[Source] = CORE_SOURCES) -> DataFrame:
        """List the tables' data files and their sizes without opening them."""
        files_df = self.spark.read.format("binaryFile").load(
            self._glob(sources), recursiveFileLookup=True
        )
        path = F.substr("path", F.lit(len(str(self.root).rstrip("/")) + 2))
        return files_df.filter(~path.rlike("/[._]") & (F.col("length") > 0)).select(
            F.substring_index(path, ".", 1).alias("table_name"),
            path.alias("file_path"),
            F.col("length").alias("size_bytes"),
        )

    def _glob(self, sources: Sequence[Source]) -> str:
        return f"{self.root.pattern}/{{{','.join(source.name for source in sources)}}}.parquet"

    def _layout(self, source: Source) -> dict[str, str]:
        """Return the reader options for the table's folder layout.

        ``column=value`` folders allow partition pruning; other folders are read recursively.
        """
        path = self.location(source)
        return (
            {"basePath": str(path)}
            if path.is_partitioned()
            else {"recursiveFileLookup": "true"}
        )

    def _scan(self, source: Source, schema: StructType | None = None) -> DataFrame:
        path = self.location(source).pattern
        return self.spark.read.load(path, "parquet", schema, **self._layout(source))

    def _checked_schema(self, source: Source) -> StructType:
        """Validate that every file has the declared columns and return the declared schema.

        Spark would otherwise fill missing columns with nulls. IDs stored as strings stay strings.
        """
        if source not in self._schemas:
            raw_df = self._scan(source)
            missing = [name for name in source.columns if name not in raw_df.columns]
            if missing:
                raise SourceError(
                    f"Table {source.name} lacks the columns {', '.join(missing)}"
                )
            types = {
                name: (
                    TEXT
                    if data_type == ID and raw_df.schema[name].dataType == TEXT
                    else data_type
                )
                for name, data_type in source.types.items()
            }
            schema = Source(source.name, types).schema
            if self.location(source).is_folder():
                self._check_every_file(source, schema)
            self._schemas[source] = schema
        return self._schemas[source]

    def _check_every_file(self, source: Source, schema: StructType) -> None:
        """Detect files with missing columns by scanning for sentinel defaults on the executors.

        Parquet statistics rule out the sentinels in complete files, so their rows are skipped.
        Spark doesn't use statistics for TIMESTAMP_NTZ columns, so those are scanned separately.
        """

        def find_missing_columns(fields: Sequence[StructField]) -> DataFrame:
            sentinel_fields = [
                StructField(
                    f.name,
                    f.dataType,
                    metadata={"EXISTS_DEFAULT": _NULL_SENTINELS[f.dataType]},
                )
                for f in fields
            ]
            is_missing = {
                f.name: F.col(f.name) == F.expr(_NULL_SENTINELS[f.dataType])
                for f in fields
            }
            names = F.concat_ws(
                ", ", *(F.when(cond, name) for name, cond in is_missing.items())
            )
            df = self._scan(source, StructType(sentinel_fields))
            incomplete_df = df.filter(reduce(operator.or_, is_missing.values()))
            return incomplete_df.select(names, "_metadata.file_path")

        groups = (
            [f for f in schema if (f.dataType == TIME) == is_ntz]
            for is_ntz in (False, True)
        )
        errors_df = reduce(
            DataFrame.union,
            (find_missing_columns(fields) for fields in groups if fields),
        )
        if error := errors_df.agg(F.min(F.struct("*"))).first()[0]:
            raise SourceError(
                f"Table {source.name} lacks the columns {error[0]} in {error[1]}"
            )
