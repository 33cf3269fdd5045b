"""JDBC source and sink for relational databases."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from tillhouse.errors import JobError
from tillhouse.sources.scratch import create_scratch_folder

SETTINGS_PREFIX = "spark.tillhouse.database."
URL_SETTING = f"{SETTINGS_PREFIX}url"

# Maximum decimal precision supported by all common databases. Spark fits wider decimals by
# reducing their scale, which loses the cents.
DECIMAL_DIGITS = 31

_WRITE_ATTEMPTS = 3


class DatabaseNotConfiguredError(JobError):
    """No JDBC URL is configured."""


class IncompleteLoadError(JobError):
    """A database table's row count doesn't match the number of rows written."""


@dataclass(frozen=True)
class Database:
    """A database that executors read and write using at most `connections` parallel connections.

    `options` holds additional Spark JDBC options, such as ``user`` and ``password``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Create a `Database` from the Spark config.

        `url` overrides `URL_SETTING`. Other settings under `SETTINGS_PREFIX` become JDBC options.
        """
        options = {
            setting.removeprefix(SETTINGS_PREFIX): value
            for setting, value in spark.conf.getAll.items()
            if setting.startswith(SETTINGS_PREFIX)
        }
        configured_url = options.pop("url", None)
        url = url or configured_url
        if not url:
            raise DatabaseNotConfiguredError(
                f"Set {URL_SETTING} to the database's JDBC address"
            )
        return cls(spark, url, options=options)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create a temporary in-process Derby database, accessible only in local mode."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise DatabaseNotConfiguredError(
                f"Executors can't reach an embedded database; set {URL_SETTING} instead"
            )
        folder = str(create_scratch_folder(spark, "database")).removeprefix("file:")
        system = spark._jvm.java.lang.System
        if not system.getProperty("derby.stream.error.file"):
            system.setProperty("derby.stream.error.file", f"{folder}/derby.log")
        return cls(spark, f"jdbc:derby:{folder}/shop;create=true")

    def write(self, df: DataFrame, table: str) -> None:
        """Drop and recreate `table`, then load `df` into it.

        Each task commits in a single transaction, so a failed task leaves no partial rows. However,
        a task lost just after its commit is retried and writes duplicates, so the row count is
        verified and the table is reloaded on a mismatch.
        """
        for column in df.schema:
            data_type = column.dataType
            if (
                isinstance(data_type, DecimalType)
                and data_type.precision > DECIMAL_DIGITS
            ):
                narrowed = df[column.name].cast(
                    DecimalType(DECIMAL_DIGITS, data_type.scale)
                )
                df = df.withColumn(column.name, narrowed)
        writer = df.write.format("jdbc").options(
            **self._options(dbtable=table, batchsize=10_000)
        )
        expected = df.count()
        for _ in range(_WRITE_ATTEMPTS):
            writer.mode("overwrite").save()
            actual = self.count(table)
            if actual == expected:
                return
        raise IncompleteLoadError(
            f"Table {table} has {actual} rows instead of {expected}"
        )

    def count(self, table: str) -> int:
        return self.query(f"SELECT COUNT(*) AS row_count FROM {table}").first()[0]

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return self.spark.read.format("jdbc").options(**self._options(query=sql)).load()

    def read(self, table: str, partition_col: str | None = None) -> DataFrame:
        """Read a table, in parallel over all connections if given an integer `partition_col`."""
        reader = self.spark.read.format("jdbc").options(**self._options(dbtable=table))
        if partition_col:
            column = self.quoted(partition_col)
            bounds_df = self.query(
                f"SELECT MIN({column}) lo, MAX({column}) hi FROM {table}"
            )
            low, high = bounds_df.first()
            if low is not None:
                reader = reader.options(
                    partitionColumn=partition_col, lowerBound=low, upperBound=high
                )
        return reader.load()

    def quoted(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        quote = "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        return quote + column.replace(quote, 2 * quote) + quote

    def _options(self, **extra_options: str | int) -> dict[str, str | int]:
        return {
            "url": self.url,
            "numPartitions": self.connections,
            "fetchsize": 10_000,
            "preferTimestampNTZ": "true",
            **extra_options,
            **self.options,
        }
