"""Read-only ad hoc SQL on the three marts, for statements submitted by users or tools."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import JobError
from tillhouse.operators.frames import create_local_df
from tillhouse.operators.skew import lookup_join
from tillhouse.plans import tables
from tillhouse.plans.models import warehouse_with_marts
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import MART_REQUESTS
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.warehouse import Warehouse

OK, REFUSED, FAILED = "ok", "refused", "failed"

# Keywords a statement may start with, and keywords it must not contain, even inside quotes.
ALLOWED_START_KEYWORDS = frozenset({"SELECT", "WITH"})
WRITE_KEYWORDS = frozenset(
    "INSERT UPDATE DELETE DROP TRUNCATE CREATE ALTER GRANT REVOKE COPY VACUUM ANALYZE"
    " MERGE INTO".split()
)

# Forbidden Spark operators and expressions, mapped to the action named in the error message.
_FORBIDDEN_PLAN_NODES = {
    "ScriptTransformation": "run programs",
    "CallMethodViaReflection": "call Java methods",
}

# Prevent statements from reading files, configuration and environment variables.
_CONSOLE_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}

_MAX_CONCURRENT_STATEMENTS = 32


class StatementRefusedError(JobError):
    """The statement failed read-only validation and was not executed."""


class StatementFailedError(JobError):
    """The statement is not a single valid query on the marts."""


def validate_read_only(statement: str | None) -> None:
    """Reject a statement unless it starts with SELECT or WITH and contains no write keywords."""
    first_token = (statement or "").upper().split()[:1]
    if not ALLOWED_START_KEYWORDS.intersection(first_token):
        raise StatementRefusedError("A statement must begin with SELECT or WITH")
    matched_keywords = WRITE_KEYWORDS.intersection(
        re.findall(r"\w+", statement.upper())
    )
    if matched_keywords:
        raise StatementRefusedError(
            f"A statement may not contain {', '.join(sorted(matched_keywords))}"
        )


def _forbidden_actions(df: DataFrame) -> Iterator[str]:
    """Yield a description of each forbidden action in the DataFrame's analyzed plan."""

    def to_list(scala_seq: JavaObject) -> list[JavaObject]:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    operators = [df._jdf.queryExecution().analyzed()]
    expressions = []
    while operators or expressions:
        if operators:
            node = operators.pop()
            operators += to_list(node.children()) + to_list(node.subqueries())
            expressions += to_list(node.expressions())
        else:
            node = expressions.pop()
            expressions += to_list(node.children())
        node_name = node.nodeName()
        if node_name in _FORBIDDEN_PLAN_NODES:
            yield _FORBIDDEN_PLAN_NODES[node_name]
        # Tables and views from outside the console's session always have a qualified name.
        if node_name == "SubqueryAlias" and node.identifier().qualifier().nonEmpty():
            yield "read other tables"


class MartConsole:
    """Runs SQL statements in an isolated session with the marts registered as temporary views.

    This guards against mistakes and casual misuse. To protect against an attacker, also run it
    under an account that can only read the marts.
    """

    def __init__(self, warehouse: Warehouse):
        self._session = warehouse.spark.newSession()
        for setting, value in _CONSOLE_SETTINGS.items():
            self._session.conf.set(setting, value)
        marts = Warehouse(self._session, str(warehouse.root))
        for spec in tables.MARTS:
            marts.read(spec).createTempView(spec.name)

    def ask(self, statement: str | None) -> DataFrame:
        """Return a query's full result. It must pass `validate_read_only` and read only marts."""
        validate_read_only(statement)
        try:
            result = self._session.sql(statement)
        except (PySparkException, Py4JJavaError) as error:
            raise StatementFailedError(str(error)) from error
        if action := next(_forbidden_actions(result), None):
            raise StatementFailedError(f"A statement may not {action}")
        return result

    def outcome(self, statement: str | None) -> tuple[str, int | None]:
        """Execute a statement and return its status and, on success, its row count."""
        try:
            observation = Observation()
            observed_df = self.ask(statement).observe(
                observation, F.count(F.lit(1)).alias("rows")
            )
            # Use a noop write: count() would prune the selected expressions and hide their errors.
            observed_df.write.format("noop").mode("append").save()
            return OK, observation.get["rows"]
        except StatementRefusedError:
            return REFUSED, None
        except (StatementFailedError, PySparkException, Py4JJavaError):
            return FAILED, None


def run_mart_query(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    *,
    statement: str,
) -> DataFrame:
    """Run one read-only statement on the marts and return its full result."""
    return MartConsole(warehouse_with_marts(spark, lake_dir, warehouse_dir)).ask(
        statement
    )


def query_marts(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each pending request's status and row count. A failure doesn't affect the others."""
    console = MartConsole(warehouse_with_marts(spark, lake_dir, warehouse_dir))
    requests = Lake(spark, lake_dir).read(MART_REQUESTS).fillna({"sql_text": ""})
    requests = requests.withColumn("digest", F.sha2("sql_text", 256))
    # Each distinct statement runs as a separate Spark query. They are submitted in batches, and
    # each batch's results are written before the next batch is fetched.
    statements = requests.select("digest", "sql_text").distinct().toLocalIterator()
    results_dir = create_scratch_folder(spark, "answers")
    schema = "digest string, status string, row_count long"
    for batch in batched(statements, _MAX_CONCURRENT_STATEMENTS):
        outcomes = run_concurrently(
            spark, (partial(console.outcome, sql) for _, sql in batch)
        )
        rows = [
            (digest, *outcome)
            for (digest, _), outcome in zip(batch, outcomes, strict=True)
        ]
        create_local_df(spark, rows, schema).coalesce(1).write.parquet(
            str(results_dir), mode="append"
        )
    results = spark.read.schema(schema).parquet(results_dir.pattern)
    return lookup_join(requests.drop("sql_text"), results, ["digest"], "inner").drop(
        "digest"
    )
