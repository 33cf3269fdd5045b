"""DuckDB SQL over the lake tables for the silver tables, marts and intermediate datasets."""

from tillhouse.plans.models import BRONZE_VIEWS

REVENUE = "CAST(quantity * CAST(unit_price AS DECIMAL(28,2)) AS DECIMAL(38,2))"


def segment_of(revenue: str, vip: int = 10_000) -> str:
    return f"""CASE WHEN {revenue} >= {vip} THEN 'VIP'
                    WHEN {revenue} >= 5000 THEN 'TOP_TIER' ELSE 'REGULAR' END"""


def tier_of(price: str) -> str:
    return f"""CASE WHEN {price} > 1000 THEN 'PREMIUM'
                    WHEN {price} > 500 THEN 'MEDIO' ELSE 'BASICO' END"""


def silver_sales_from(sales_table: str, *passthrough_columns: str) -> str:
    return f"""
    SELECT sale_id, customer_id, product_id, quantity, unit_price AS sale_price, sold_at, channel,
           {REVENUE} AS revenue, sold_at::DATE AS sale_date, year(sold_at)::INT AS sale_year,
           month(sold_at)::INT AS sale_month, day(sold_at)::INT AS sale_day,
           dayofweek(sold_at)::INT AS weekday, hour(sold_at)::INT AS sale_hour
           {"".join(f", {column}" for column in passthrough_columns)}
    FROM {sales_table}"""


# Aggregate expressions over rows containing both list_price and competitor_price.
GAP_VS_AVERAGE = """
    CASE WHEN sum(competitor_price) > 0
         THEN (100 * sum(list_price - competitor_price))::DOUBLE / sum(competitor_price)::DOUBLE
    END"""
POSITION = """
    CASE WHEN list_price > max(competitor_price) THEN 'MAIS_CARO_QUE_TODOS'
         WHEN list_price < min(competitor_price) THEN 'MAIS_BARATO_QUE_TODOS'
         WHEN sum(list_price - competitor_price) > 0 THEN 'ACIMA_DA_MEDIA'
         WHEN sum(list_price - competitor_price) < 0 THEN 'ABAIXO_DA_MEDIA'
         ELSE 'NA_MEDIA' END"""
BENCHMARKS = """
    avg(competitor_price) AS competitor_avg, min(competitor_price) AS competitor_min,
    max(competitor_price) AS competitor_max"""

BRONZE_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{view.name}' AS view_name, '{column}' AS column_name, {position} AS column_position,
               count(*) AS row_count, count(*) - count({column}) AS null_count
        FROM {source.name}"""
    for source, view in BRONZE_VIEWS.items()
    for position, column in enumerate(source.columns, start=1)
)

SILVER_SALES = silver_sales_from("shop_sales")

SILVER_CUSTOMERS = """
    SELECT customer_id, customer_name, state, country, registered_at FROM shop_customers"""

SILVER_PRODUCTS = f"""
    SELECT product_id, product_name, category, brand, list_price, created_at,
           {tier_of("list_price")} AS price_tier
    FROM shop_products"""

SILVER_COMPETITOR_PRICES = """
    SELECT product_id, competitor, competitor_price, collected_at,
           collected_at::DATE AS collected_date
    FROM competitor_prices"""


def hourly_sales_from(sales_table: str) -> str:
    return f"""
    SELECT sale_date, sale_year, sale_month, sale_day,
           ['Domingo', 'Segunda', 'Terca', 'Quarta', 'Quinta', 'Sexta', 'Sabado'][weekday + 1]
               AS weekday_name,
           sale_hour, sum(revenue) AS revenue, sum(quantity)::BIGINT AS units,
           count(DISTINCT sale_id) AS sale_count, count(DISTINCT customer_id) AS unique_customers,
           avg(revenue) AS avg_ticket
    FROM ({silver_sales_from(sales_table)})
    GROUP BY ALL"""


def customer_revenue_from(sales_table: str) -> str:
    return f"""
    SELECT customer_id, customer_name, state, sum(revenue) AS revenue,
           count(DISTINCT sale_id) AS purchase_count, avg(revenue) AS avg_ticket,
           min(sale_date) AS first_purchase, max(sale_date) AS last_purchase
    FROM ({silver_sales_from(sales_table)}) LEFT JOIN shop_customers USING (customer_id)
    GROUP BY ALL"""


def price_competitiveness_from(sales_table: str) -> str:
    return f"""
    SELECT *,
           (SELECT coalesce(sum({REVENUE}), 0) FROM {sales_table} WHERE product_id = offer.product_id)
               AS revenue,
           (SELECT coalesce(sum(quantity), 0) FROM {sales_table} WHERE product_id = offer.product_id)
               ::BIGINT AS units
    FROM (
        SELECT product_id, product_name, category, brand, list_price AS our_price, {BENCHMARKS},
               count(DISTINCT competitor) AS competitor_count, {GAP_VS_AVERAGE} AS gap_vs_avg_pct,
               CASE WHEN competitor_min > 0
                    THEN 100 * (list_price - competitor_min)::DOUBLE / competitor_min END
                   AS gap_vs_min_pct,
               {POSITION} AS price_position
        FROM shop_products JOIN competitor_prices USING (product_id)
        GROUP BY product_id, product_name, category, brand, list_price
        HAVING count(competitor_price) > 0
    ) offer"""


HOURLY_SALES = hourly_sales_from("shop_sales")

CUSTOMER_REVENUE = customer_revenue_from("shop_sales")

CUSTOMER_SEGMENTS = f"""
    SELECT *, {segment_of("revenue")} AS segment,
           row_number() OVER (ORDER BY revenue DESC NULLS FIRST, customer_id, customer_name, state)
               AS revenue_rank
    FROM ({CUSTOMER_REVENUE})"""

PRICE_COMPETITIVENESS = price_competitiveness_from("shop_sales")

SALES_WITH_CUSTOMERS = f"""
    SELECT sale_id, sold_at, customer_id, product_id, {REVENUE} AS revenue, customer_name, state
    FROM shop_sales LEFT JOIN shop_customers USING (customer_id)"""

PRODUCTS_WITH_COMPETITORS = """
    SELECT product_id, product_name, category, list_price, competitor, competitor_price,
           collected_at
    FROM shop_products LEFT JOIN competitor_prices USING (product_id)"""

PRODUCT_SALES = f"""
    SELECT product_id, sum({REVENUE}) AS revenue, sum(quantity)::BIGINT AS units
    FROM shop_sales GROUP BY product_id"""

COMPETITOR_BENCHMARKS = f"""
    SELECT product_id, product_name, category, brand, list_price AS our_price, {BENCHMARKS},
           count(DISTINCT competitor) AS competitor_count
    FROM shop_products LEFT JOIN competitor_prices USING (product_id)
    GROUP BY ALL"""
