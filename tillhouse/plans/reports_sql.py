"""The daily report and the pricing export as DuckDB SQL over the lake tables."""

from tillhouse.plans.dashboards_sql import format_currency, format_integer
from tillhouse.plans.layers_sql import (
    CUSTOMER_SEGMENTS,
    HOURLY_SALES,
    PRICE_COMPETITIVENESS,
)

DAILY_SALES_SUMMARY = f"""
    SELECT sale_date, weekday_name, sum(revenue) AS revenue, sum(sale_count)::BIGINT AS sale_count,
           sum(unique_customers)::BIGINT AS customer_hours, avg(avg_ticket) AS avg_ticket
    FROM ({HOURLY_SALES}) GROUP BY ALL"""

RECENT_SALES_DAYS = f"{DAILY_SALES_SUMMARY} ORDER BY sale_date DESC NULLS FIRST LIMIT 7"

SEGMENT_SUMMARY = f"""
    SELECT row_number() OVER (ORDER BY revenue DESC NULLS FIRST, segment)::INT AS line_no, *
    FROM (
        SELECT segment, count(*) AS customers, sum(revenue) AS revenue,
               avg(avg_ticket) AS avg_ticket, avg(purchase_count) AS avg_purchases
        FROM ({CUSTOMER_SEGMENTS}) GROUP BY segment)"""

POSITION_SUMMARY = f"""
    SELECT row_number() OVER (ORDER BY products DESC, price_position)::INT AS line_no, *
    FROM (
        SELECT price_position, count(*) AS products, avg(gap_vs_avg_pct) AS avg_gap_pct,
               sum(revenue) AS revenue
        FROM ({PRICE_COMPETITIVENESS}) GROUP BY price_position)"""

CRITICAL_PRODUCTS = f"""
    SELECT row_number() OVER (ORDER BY gap_vs_avg_pct DESC NULLS FIRST, product_id, product_name,
                                       category, brand, our_price)::INT AS line_no,
           product_id, product_name, category, our_price, competitor_avg, gap_vs_avg_pct, revenue
    FROM ({PRICE_COMPETITIVENESS}) WHERE our_price > competitor_max QUALIFY line_no <= 10"""

DAILY_REPORT = f"""
    SELECT 'recent_sales_days' AS section,
           row_number() OVER (ORDER BY sale_date DESC NULLS FIRST)::INT AS line_no,
           sale_date::VARCHAR AS label, sale_count AS item_count, revenue, avg_ticket AS measure
    FROM ({RECENT_SALES_DAYS})
    UNION ALL
    SELECT 'segment_summary', line_no, segment, customers, revenue, avg_ticket
    FROM ({SEGMENT_SUMMARY})
    UNION ALL
    SELECT 'position_summary', line_no, price_position, products, revenue, avg_gap_pct
    FROM ({POSITION_SUMMARY})
    UNION ALL
    SELECT 'critical_products', line_no, product_name, NULL, revenue, gap_vs_avg_pct
    FROM ({CRITICAL_PRODUCTS})"""

FORMATTED_PRICING = f"""
    SELECT product_id, product_name, category, brand, our_price,
           {format_currency("our_price")} AS price_text, {format_currency("revenue")} AS revenue_text,
           {format_integer("units")} AS units_text,
           if(gap_vs_avg_pct = 0, '0.0%', printf('%+.1f%%', gap_vs_avg_pct)) AS gap_text
    FROM ({PRICE_COMPETITIVENESS})"""
