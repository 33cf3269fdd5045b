"""DuckDB SQL over the lake tables for the expected final output of the sales streams."""

from tillhouse.plans.layers_sql import HOURLY_SALES, REVENUE, SILVER_SALES, segment_of
from tillhouse.plans.quality_sql import HAS_BAD_CHANNEL, HAS_NULL, is_orphan

CURRENT_SALES = f"""
    SELECT *, {REVENUE} AS revenue
    FROM (FROM shop_sales UNION ALL BY NAME FROM sales_arrivals)
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sale_id
        ORDER BY load_no DESC, sold_at DESC, quantity DESC, unit_price DESC, customer_id DESC,
                 product_id DESC, channel DESC) = 1"""

CLOCK_HOUR_SALES = f"""
    SELECT sale_date + to_hours(sale_hour) AS hour_start, revenue, units, sale_count,
           unique_customers, avg_ticket
    FROM ({HOURLY_SALES}) WHERE sale_date IS NOT NULL"""

CUSTOMER_TOTALS = f"""
    SELECT *, {segment_of("revenue")} AS segment
    FROM (
        SELECT customer_id, count(*) AS sale_rows, sum(revenue) AS revenue,
               min(sale_date) AS first_purchase, max(sale_date) AS last_purchase
        FROM ({SILVER_SALES}) WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

DELIVERY_CHECKS = f"""
    SELECT *, CASE WHEN rows_with_null + bad_channel + unknown_customer > 0 THEN 'fail'
                   WHEN unknown_product > 0 THEN 'warn' ELSE 'pass' END AS status
    FROM (
        SELECT load_no, count(*) AS sale_rows, count(*) FILTER ({HAS_NULL}) AS rows_with_null,
               count(*) FILTER ({HAS_BAD_CHANNEL}) AS bad_channel,
               count(*) FILTER ({is_orphan("customer_id", "shop_customers")}) AS unknown_customer,
               count(*) FILTER ({is_orphan("product_id", "shop_products")}) AS unknown_product,
               max(sold_at) AS newest_at
        FROM sales_arrivals GROUP BY load_no)"""
