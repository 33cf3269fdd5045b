"""Small DataFrame helpers shared by the operators."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def with_label_columns(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify each row's source after a union."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def all_not_null(*columns: str) -> Column:
    """Build an all-columns-non-null predicate. Unlike ``dropna``, it is pushed down to scans."""
    return reduce(operator.and_, (F.isnotnull(name) for name in columns))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as rules or dates, that needs no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
