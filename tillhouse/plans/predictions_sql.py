"""DuckDB SQL over the lake tables for the ML model outputs that can be expressed in SQL.

Elasticity has a closed form. The other queries return the output rows without the predictions.
"""

from tillhouse.plans.layers_sql import SILVER_SALES
from tillhouse.plans.market_sql import CATALOGUE

PRICE_ELASTICITY = f"""
    WITH centred AS (
        SELECT category, product_id, ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
               ln(quantity) - avg(ln(quantity)) OVER product AS y,
               unit_price > min(unit_price) OVER product AS varies
        FROM shop_sales JOIN ({CATALOGUE}) USING (product_id)
        WHERE quantity > 0 AND unit_price > 0 AND category IS NOT NULL
        WINDOW product AS (PARTITION BY product_id)
    )
    SELECT category, count(*) AS sale_rows, count(DISTINCT product_id) AS products,
           CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
    FROM centred GROUP BY category"""

FORECAST_DAYS = f"""
    WITH sales AS ({SILVER_SALES})
    SELECT DATE '2025-06-03' + n,
           (SELECT coalesce(sum(revenue), 0) FROM sales WHERE sale_date = DATE '2025-06-03' + n),
           (SELECT coalesce(sum(revenue), 0) FROM sales WHERE sale_date = DATE '2025-05-27' + n % 7)
    FROM (SELECT range::INT AS n FROM range(28))"""

FORECAST_PRODUCTS = """
    SELECT product_id, coalesce(sum(quantity) FILTER (day BETWEEN 0 AND 27), 0),
           coalesce(sum(quantity) FILTER (day BETWEEN -28 AND -1), 0)
    FROM (SELECT *, sold_at::DATE - DATE '2025-06-03' AS day FROM shop_sales)
    WHERE product_id IS NOT NULL AND quantity > 0
    GROUP BY product_id HAVING min(day) < 0"""

CHURN_OUTCOMES = f"""
    SELECT customer_id, DATE '2025-04-01' - max(sale_date) FILTER (sale_date < '2025-04-01'),
           count(*) FILTER (sale_date BETWEEN '2025-04-01' AND '2025-06-30') = 0
    FROM ({SILVER_SALES}) WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING min(sale_date) < '2025-04-01'"""

BUYER_MEASURES = f"""
    SELECT customer_id, DATE '2025-07-01' - max(sale_date), count(*), sum(revenue)
    FROM ({SILVER_SALES}) WHERE customer_id IS NOT NULL AND sale_date < '2025-07-01' AND revenue > 0
    GROUP BY customer_id"""

RECOMMENDATION_LINES = """
    WITH owned AS (
        SELECT DISTINCT customer_id, product_id FROM shop_sales
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND sold_at < '2025-04-01'
    ), buyers AS (
        SELECT customer_id, (SELECT count(DISTINCT product_id) FROM owned) - count(*) AS eligible
        FROM owned GROUP BY customer_id
    )
    SELECT customer_id, unnest(generate_series(1, least(eligible, 10))) FROM buyers"""

PRODUCTS_TO_CATEGORIZE = """
    SELECT product_id, min(category) FROM shop_products WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING count(category) = 0 OR count(*) FILTER (created_at < '2025-01-01') = 0"""

COMPETITOR_COVERAGE = """
    SELECT competitor, count(*), count(DISTINCT product_id) FROM competitor_prices
    WHERE product_id IS NOT NULL AND competitor IS NOT NULL AND competitor_price > 0
    GROUP BY competitor"""
