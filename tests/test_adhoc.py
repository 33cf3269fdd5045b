"""Tests for ad hoc SQL on the marts. The malicious statements are synthetic test inputs."""

import duckdb
import pytest

from tests.support import add_parquet_file, run_sql, to_tuples
from tillhouse.plans import adhoc, layers_sql
from tillhouse.plans.adhoc import FAILED, OK, REFUSED, MartConsole
from tillhouse.sources.schemas import MART_REQUESTS
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def console(spark, corner_warehouse) -> MartConsole:
    spark.range(1).createOrReplaceTempView("payroll")
    spark.range(1).createOrReplaceGlobalTempView("payroll")
    spark.sql("CREATE OR REPLACE VIEW salaries AS SELECT 1 AS id")
    return MartConsole(Warehouse(spark, corner_warehouse))


@pytest.mark.parametrize(
    ("statement", "rows"),
    [
        ("SELECT * FROM hourly_sales", 5),
        (" \n\tselect state AS last_update FROM Customer_Segments;", 5),
        (
            "WITH p AS (SELECT * FROM price_competitiveness) SELECT 1 FROM p WHERE units > 0; --",
            3,
        ),
        (
            "SELECT a.units, b.units FROM hourly_sales a JOIN hourly_sales b USING (sale_hour)",
            7,
        ),
        (
            "SELECT 1 FROM hourly_sales WHERE units > (SELECT max(units) FROM hourly_sales `a.b`)",
            0,
        ),
        (
            "SELECT 1 FROM price_competitiveness WHERE product_name <> 'Espelho Reflect(2)'",
            6,
        ),
        ("SELECT '\nSubqueryAlias a.b\nScriptTransformation ' AS `java_method(`", 1),
        ("SELECT * FROM hourly_sales WHERE 1 = 0", 0),
        ("SELECT * FROM hourly_sales ORDER BY units LIMIT 2", 2),
        ("SELECT ';', map(1, 2), INTERVAL 1 DAY, NULL, '{braces}'", 1),
    ],
)
def test_valid_mart_query_succeeds(console, statement, rows):
    assert console.outcome(statement) == (OK, rows)


@pytest.mark.parametrize(
    "statement",
    [
        None,
        " \n",
        "SHOW TABLES",
        "SELECT* FROM hourly_sales",
        "-- totals\nSELECT 1",
        "SELECT 1; drop VIEW hourly_sales",
        "SELECT 'price drop'",
        "WITH old AS (SELECT 1) INSERT INTO hourly_sales SELECT * FROM old",
    ],
)
def test_statement_failing_read_only_check_is_refused(console, statement):
    assert console.outcome(statement) == (REFUSED, None)


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 1; SELECT 2",
        "SELECT sum(revenue FROM hourly_sales",
        "SELECT margin FROM hourly_sales",
        "SELECT revenue / sale_hour FROM hourly_sales",
        "SELECT * FROM payroll",
        "SELECT * FROM global_temp.payroll",
        "SELECT (SELECT max(id) FROM salaries) FROM hourly_sales",
        "SELECT * FROM IDENTIFIER('sala' || 'ries')",
        "SELECT java_method('java.lang.Math', 'abs', -1)",
        "WITH a AS (SELECT try_reflect('java.lang.Math', 'abs', -1) b) SELECT (SELECT b FROM a)",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'abs', -1) AS one",
        "SELECT TRANSFORM (units) USING 'cat' FROM hourly_sales",
    ],
)
def test_invalid_query_or_access_outside_marts_fails(console, statement):
    assert console.outcome(statement) == (FAILED, None)


def test_files_cannot_be_read_by_path(console, corner_lake):
    statement = f"SELECT * FROM parquet.`{corner_lake}/shop_sales.parquet`"
    assert console.outcome(statement) == (FAILED, None)


def test_variable_substitution_is_disabled(console):
    assert to_tuples(console.ask("SELECT '${env:PATH}'")) == [("${env:PATH}",)]


def test_requests_are_isolated(spark, tmp_path, corner_warehouse):
    statements = [
        "DELETE FROM hourly_sales",
        "SELECT nothing",
        "SELECT * FROM hourly_sales",
    ] * 12
    add_parquet_file(tmp_path, MART_REQUESTS, enumerate(statements))
    results = sorted(
        to_tuples(adhoc.query_marts(spark, str(tmp_path), corner_warehouse))
    )
    assert [result[1:] for result in results] == [
        (REFUSED, None),
        (FAILED, None),
        (OK, 5),
    ] * 12


def test_pending_request_results_match_duckdb(spark, small_lake):
    marts = {
        "hourly_sales": run_sql(small_lake, layers_sql.HOURLY_SALES),
        "customer_segments": run_sql(small_lake, layers_sql.CUSTOMER_SEGMENTS),
        "price_competitiveness": run_sql(small_lake, layers_sql.PRICE_COMPETITIVENESS),
    }
    statements = dict(to_tuples(run_sql(small_lake, "FROM mart_requests")))
    results = to_tuples(adhoc.query_marts(spark, small_lake))
    assert sorted(request_id for request_id, _, _ in results) == sorted(statements)
    for request_id, status, row_count in results:
        if status == OK:
            assert row_count == len(
                run_sql(small_lake, statements[request_id], **marts)
            )
        elif status == FAILED and ";" not in statements[request_id]:
            with pytest.raises(duckdb.Error):
                run_sql(small_lake, statements[request_id], **marts)
