"""Building small lakes, comparing results, and stopping jobs halfway."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.operators.skew import MIN_TASK_ROWS_SETTING
from tillhouse.sources.schemas import (
    CORE_SOURCES,
    LIST_PRICE_HISTORY,
    MART_REQUESTS,
    PRICE,
    SALES_ARRIVALS,
    TEXT_SALES,
    TIME,
    Source,
)
from tillhouse.sources.warehouse import StoredTable

ALL_SOURCES = (
    *CORE_SOURCES,
    SALES_ARRIVALS,
    TEXT_SALES,
    LIST_PRICE_HISTORY,
    MART_REQUESTS,
)

# Nothing counts as small and any key may be hot, so jobs take the paths meant for large tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_TASK_ROWS_SETTING: "1",
}

# No table counts as small either, but broadcasts are not switched off.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(source: Source, rows: Iterable[Sequence]) -> pa.Table:
    """Rows of a source, in which times may be written as text and prices as plain numbers."""
    readers = {
        TIME: lambda value: at(str(value)),
        PRICE: lambda value: Decimal(str(value)),
    }
    records = [
        {
            name: (
                value if value is None or kind not in readers else readers[kind](value)
            )
            for (name, kind), value in zip(source.types.items(), row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(source.schema))


def make_source_df(
    spark: SparkSession, source: Source, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(source, rows), source.schema)


def add_parquet_file(
    lake: Path | str, source: Source, rows: Iterable[Sequence]
) -> Path:
    """Add one Parquet file to a table's folder."""
    folder = Path(lake) / f"{source.name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    file = folder / f"part-{len(list(folder.iterdir())):03d}.parquet"
    pq.write_table(make_arrow_table(source, rows), file)
    return file


def write_lake(
    lake: Path, tables: Mapping[Source, Sequence[Sequence]], files: int = 1
) -> str:
    """A lake with the given rows, and every other table empty."""
    for source in ALL_SOURCES:
        for number in range(files):
            add_parquet_file(lake, source, tables.get(source, [])[number::files])
    return str(lake)


def run_sql(lake: str, sql: str, **results: DataFrame | pa.Table) -> pa.Table:
    """The result of DuckDB SQL over a lake's tables, and over any `results` by their names."""
    with duckdb.connect() as database:
        for source in ALL_SOURCES:
            path = Path(lake) / f"{source.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            database.execute(
                f"CREATE VIEW {source.name} AS FROM read_parquet('{files}')"
            )
        for name, rows in results.items():
            database.register(
                name, rows.toArrow() if isinstance(rows, DataFrame) else rows
            )
        return pa.table(database.sql(sql))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """The rows of a result, in its own order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def values(table: DataFrame | pa.Table, column: str) -> list:
    """One column of a result, in the result's own order."""
    return (table.toArrow() if isinstance(table, DataFrame) else table)[
        column
    ].to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """The same rows equally often, in any order. Doubles may differ in their last digits."""

    def order(row: tuple) -> list:
        return [
            (v is None, float(f"{v:.7g}") if isinstance(v, float) else v) for v in row
        ]

    def same(first: object, second: object) -> bool:
        if isinstance(first, float) and isinstance(second, float):
            return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
        return first == second

    found = sorted(to_tuples(actual), key=order)
    wanted = sorted(
        expected if isinstance(expected, list) else to_tuples(expected), key=order
    )
    for found_row, wanted_row in zip(found, wanted):
        assert len(found_row) == len(wanted_row)
        assert all(
            map(same, found_row, wanted_row)
        ), f"{found_row} instead of {wanted_row}"
    assert len(found) == len(wanted), f"{len(found)} rows instead of {len(wanted)}"


def assert_matches_sql(result: DataFrame, lake: str, sql: str) -> None:
    """The same column names, types and rows as the SQL gives on the lake."""
    actual = result.toArrow()
    expected = run_sql(lake, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def count_rows_on_disk(folder: object) -> int:
    """All rows that were ever written below a folder, whether or not a table still uses them."""
    files = Path(str(folder).removeprefix("file:")).rglob("part-*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def count_shuffled_rows(rows: DataFrame) -> int:
    """Compute a result, and count the rows that the shuffles of its plan moved."""

    def below(step) -> int:
        name = step.nodeName()
        if name == "AdaptiveSparkPlan":
            return below(step.executedPlan())
        if name.endswith("QueryStage"):
            return below(step.plan())
        own = (
            step.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return own + sum(
            below(step.children().apply(n)) for n in range(step.children().size())
        )

    rows.collect()
    return below(rows._jdf.queryExecution().executedPlan())


def count_writes_per_table(warehouse_dir: str) -> dict[str, int]:
    pointers = Path(warehouse_dir).glob("*/*/_current")
    return {
        ".".join(own.parts[-3:-1]): json.loads(own.read_text())["writes"]
        for own in pointers
    }


def new_session_with_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """A session of its own, with other settings."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


# For a step and table name, how many more times the step may succeed.
_injected_failures: dict[tuple[str, str], int] = {}


def with_failure_injection(step: Callable) -> Callable:
    """A method of `StoredTable` that heeds `stopped_at`."""

    def stop_or_proceed(
        table: StoredTable, *arguments: object, **notes: object
    ) -> object:
        place = step.__name__, table.spec.name
        if place in _injected_failures:
            if not _injected_failures[place]:
                raise OSError("stopped by the test")
            _injected_failures[place] -= 1
        return step(table, *arguments, **notes)

    return stop_or_proceed


@contextmanager
def stopped_at(step: str, table_name: str, after: int = 0) -> Iterator[None]:
    """Expect a stop where a table would "stage", "commit" or "expose", `after` some times."""
    _injected_failures[step, table_name] = after
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        del _injected_failures[step, table_name]
