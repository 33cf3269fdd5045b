"""Data quality checks and revenue reconciliation as DuckDB SQL over the lake tables."""

from tillhouse.operators.quality import ACCEPTED_VALUES, RELATIONSHIPS, UNIQUE, Rule
from tillhouse.plans import layers_sql as layers
from tillhouse.plans.rules import KEY_AND_VALUE_RULES
from tillhouse.sources.schemas import CORE_SOURCES, CUSTOMERS, PRODUCTS, SALES

MODELS = {
    "bronze_sales": "FROM shop_sales",
    "bronze_customers": "FROM shop_customers",
    "bronze_products": "FROM shop_products",
    "bronze_competitor_prices": "FROM competitor_prices",
    "silver_sales": layers.SILVER_SALES,
    "silver_customers": layers.SILVER_CUSTOMERS,
    "silver_products": layers.SILVER_PRODUCTS,
    "silver_competitor_prices": layers.SILVER_COMPETITOR_PRICES,
    "hourly_sales": layers.HOURLY_SALES,
    "customer_segments": layers.CUSTOMER_SEGMENTS,
    "price_competitiveness": layers.PRICE_COMPETITIVENESS,
}


def is_orphan(column: str, parent_table: str) -> str:
    return f"""({column} IS NOT NULL
                AND {column} NOT IN (SELECT {column} FROM {parent_table} WHERE {column} IS NOT NULL))"""


HAS_NULL = "(" + " OR ".join(f"{column} IS NULL" for column in SALES.columns) + ")"
HAS_BAD_CHANNEL = "channel NOT IN ('ecommerce', 'loja_fisica')"


def _null_checks(table: str) -> str:
    return f"""
    SELECT '{table}', column_name, 'not_null', failures, 'fail'
    FROM (SELECT count(*) - count(COLUMNS(*)) AS '\\0' FROM {table})
         UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    WHERE column_name NOT LIKE 'gap%'"""


def _rule_check(rule: Rule) -> str:
    column = rule.column
    table = rule.table
    values = rule.values
    failures_sql = {
        UNIQUE: f"SELECT {column} FROM {table} GROUP BY {column} HAVING count({column}) > 1",
        ACCEPTED_VALUES: f"SELECT DISTINCT {column} FROM {table} WHERE {column} NOT IN {values}",
        RELATIONSHIPS: f"SELECT {column} FROM {table} WHERE {is_orphan(column, rule.parent)}",
    }[rule.check]
    return f"""
    SELECT '{table}', '{column}', '{rule.check}', count(*), '{rule.severity}' FROM ({failures_sql})"""


_CHECKS = [
    *map(_null_checks, [*(source.name for source in CORE_SOURCES), *MODELS]),
    *map(_rule_check, KEY_AND_VALUE_RULES),
]

QUALITY_REPORT = f"""
    WITH {", ".join(f"{name} AS ({query})" for name, query in MODELS.items())}
    SELECT * EXCLUDE (severity), if(failures = 0, 'pass', severity) AS status
    FROM ({" UNION ALL ".join(_CHECKS)})
         checks(table_name, column_name, check_name, failures, severity)"""

SOURCE_FRESHNESS = """
    SELECT table_name, newest_at,
           epoch(TIMESTAMP '2025-07-01 08:00:00' - newest_at) / 3600 AS age_hours,
           warn_after_hours, error_after_hours,
           CASE WHEN age_hours IS NULL OR age_hours > error_after_hours THEN 'error'
                WHEN age_hours > warn_after_hours THEN 'warn' ELSE 'pass' END AS status
    FROM (
        SELECT 'shop_sales', max(sold_at), 6, 24 FROM shop_sales
        UNION ALL SELECT 'shop_customers', max(registered_at), 24, 72 FROM shop_customers
        UNION ALL SELECT 'shop_products', max(created_at), 24, 72 FROM shop_products
        UNION ALL SELECT 'competitor_prices', max(collected_at), 12, 48 FROM competitor_prices
    ) newest(table_name, newest_at, warn_after_hours, error_after_hours)"""

MISSING_VALUES = " UNION ALL ".join(
    f"""SELECT '{source.name}' AS table_name, '{column}' AS column_name,
               {source.id_column} AS row_id, {source.time_column} AS row_time
        FROM {source.name} WHERE {column} IS NULL"""
    for source in CORE_SOURCES
    for column in source.columns
)

DUPLICATE_IDS = " UNION ALL ".join(
    f"""SELECT '{source.name}' AS table_name, '{source.id_column}' AS column_name,
               {source.id_column} AS id_value, count(*) AS occurrences,
               count(DISTINCT row({", ".join(source.columns)})) AS distinct_rows
        FROM {source.name} GROUP BY id_value HAVING count({source.id_column}) > 1"""
    for source in (SALES, CUSTOMERS, PRODUCTS)
)

UNKNOWN_CHANNELS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, 'channel' AS column_name, channel AS bad_value,
               count(*) AS occurrences
        FROM {table} WHERE {HAS_BAD_CHANNEL} GROUP BY channel"""
    for table in ("shop_sales", "sales_arrivals")
)

ORPHAN_ROWS = f"""
    SELECT 'shop_sales' AS table_name, 'customer_id' AS column_name,
           'shop_customers' AS parent_table, 'fail' AS severity, customer_id AS missing_id,
           sale_id, sold_at AS row_time
    FROM shop_sales WHERE {is_orphan("customer_id", "shop_customers")}
    UNION ALL
    SELECT 'shop_sales', 'product_id', 'shop_products', 'warn', product_id, sale_id, sold_at
    FROM shop_sales WHERE {is_orphan("product_id", "shop_products")}
    UNION ALL
    SELECT 'competitor_prices', 'product_id', 'shop_products', 'fail', product_id, NULL,
           collected_at
    FROM competitor_prices WHERE {is_orphan("product_id", "shop_products")}"""

VALIDATED_SALES = f"""
    SELECT * EXCLUDE (reasons),
           CASE reasons WHEN '' THEN 'pass' WHEN 'unknown_product' THEN 'warn' ELSE 'fail' END
               AS status,
           reasons
    FROM (
        SELECT *, concat_ws(',',
            if({HAS_NULL}, 'not_null', NULL),
            if(count(sale_id) OVER (PARTITION BY sale_id) > 1, 'unique', NULL),
            if({HAS_BAD_CHANNEL}, 'accepted_values', NULL),
            if({is_orphan("customer_id", "shop_customers")}, 'unknown_customer', NULL),
            if({is_orphan("product_id", "shop_products")}, 'unknown_product', NULL)) AS reasons
        FROM shop_sales)"""

_CUSTOMER_ROWS = """
    greatest(1, (SELECT count(*) FROM shop_customers WHERE customer_id = s.customer_id))"""
_PRICED_PRODUCTS = """(
    SELECT count(DISTINCT row(product_name, category, brand, list_price))
    FROM shop_products
    WHERE product_id = s.product_id
      AND product_id IN (SELECT product_id FROM competitor_prices
                         WHERE competitor_price IS NOT NULL))"""

REVENUE_RECONCILIATION = " UNION ALL ".join(
    f"""SELECT *, mart_revenue - silver_revenue + dropped_revenue - multiplied_revenue
                      AS unexplained
        FROM (
            SELECT '{mart}' AS mart, coalesce(sum(revenue), 0) AS silver_revenue,
                   (SELECT coalesce(sum(revenue), 0) FROM ({MODELS[mart]})) AS mart_revenue,
                   coalesce(sum(revenue) FILTER (n = 0), 0) AS dropped_revenue,
                   coalesce(sum(revenue * (n - 1)) FILTER (n > 1), 0) AS multiplied_revenue
            FROM (SELECT {layers.REVENUE} AS revenue, {fanout_expr} AS n FROM shop_sales s))"""
    for mart, fanout_expr in [
        ("hourly_sales", "1"),
        ("customer_segments", _CUSTOMER_ROWS),
        ("price_competitiveness", _PRICED_PRODUCTS),
    ]
)
