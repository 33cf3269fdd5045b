"""DuckDB reference queries for the customer analysis jobs, run over the lake tables."""

from tillhouse.plans.layers_sql import POSITION, SILVER_SALES, segment_of
from tillhouse.plans.market_sql import CATALOGUE

_PURCHASES = f"""
    SELECT *, date_trunc('month', sale_date)::DATE AS month_start
    FROM ({SILVER_SALES}) WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL"""

SEGMENT_MIGRATION = f"""
    WITH months AS (
        SELECT customer_id, month_start, coalesce(sum(revenue), 0) AS spend
        FROM ({_PURCHASES}) GROUP BY ALL
    ), running AS (
        SELECT *, sum(spend) OVER buyer AS so_far, row_number() OVER buyer AS month_no FROM months
        WINDOW buyer AS (PARTITION BY customer_id ORDER BY month_start)
    )
    SELECT month_start, if(month_no = 1, 'NEW', {segment_of("so_far - spend")}) AS segment_before,
           {segment_of("so_far")} AS segment_after, count(*) AS customers, sum(spend) AS revenue
    FROM running GROUP BY ALL"""

COHORT_RETENTION = f"""
    WITH cohorts AS (
        SELECT customer_id, min(month_start) AS cohort_month,
               count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
        FROM ({_PURCHASES}) GROUP BY customer_id
    )
    SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
           cohort_size, count(DISTINCT customer_id) AS active_customers,
           active_customers / cohort_size AS retention, coalesce(sum(revenue), 0) AS revenue
    FROM ({_PURCHASES}) JOIN cohorts USING (customer_id)
    GROUP BY cohort_month, months_since, cohort_size"""

CUSTOMERS_AT_RISK = f"""
    SELECT customer_id, {segment_of("revenue")} AS segment, * EXCLUDE (customer_id)
    FROM (
        SELECT customer_id, sum(revenue) AS revenue, max(sale_date) AS last_purchase,
               (DATE '2025-07-01' - last_purchase)::INT AS days_silent,
               coalesce(max(gap), 0)::INT AS longest_gap_days
        FROM (SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sold_at)
                            AS gap
              FROM ({_PURCHASES}) WHERE sale_date < DATE '2025-07-01')
        GROUP BY customer_id)
    WHERE revenue >= 5000 AND days_silent > 90 AND days_silent > longest_gap_days"""

SEGMENT_BY_PRICE_POSITION = f"""
    WITH positions AS (
        SELECT product_id, {POSITION} AS price_position
        FROM ({CATALOGUE}) JOIN competitor_prices USING (product_id)
        WHERE competitor_price IS NOT NULL
        GROUP BY product_id, list_price
    )
    SELECT {segment_of("spend")} AS segment, price_position, count(*) AS sale_rows,
           count(DISTINCT customer_id) AS customers, sum(revenue) AS revenue
    FROM (SELECT *, sum(revenue) OVER (PARTITION BY customer_id) AS spend FROM ({SILVER_SALES}))
    LEFT JOIN positions USING (product_id)
    GROUP BY ALL"""
