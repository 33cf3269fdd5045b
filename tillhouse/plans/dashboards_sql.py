"""DuckDB reference queries for the dashboard jobs, run over the lake tables."""

from tillhouse.plans.layers_sql import (
    CUSTOMER_SEGMENTS,
    HOURLY_SALES,
    PRICE_COMPETITIVENESS,
)


def format_integer(expr: str) -> str:
    return f"replace(format('{{:,}}', {expr}::BIGINT), ',', '.')"


def format_currency(expr: str) -> str:
    return f"""'R$ ' || if({expr} < 0, '-', '') || {format_integer(f"trunc(abs({expr}))")}
               || ',' || right({expr}::VARCHAR, 2)"""


_MONTH_LABEL = """['Todos os meses', 'Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set',
                   'Out', 'Nov', 'Dez'][sale_month + 1] AS month_label"""

_HOURLY_BY_MONTH_FILTER = f"""
    WITH hourly AS ({HOURLY_SALES})
    SELECT * FROM hourly WHERE sale_month IS NOT NULL
    UNION ALL SELECT * REPLACE (0 AS sale_month) FROM hourly"""

AVAILABLE_MONTHS = f"""
    SELECT DISTINCT sale_month, {_MONTH_LABEL} FROM ({HOURLY_SALES}) WHERE sale_month IS NOT NULL"""

SALES_DASHBOARD = f"""
    WITH days AS (
        SELECT sale_month, sale_date, sum(revenue) AS revenue, sum(sale_count) AS sale_count,
               max(unique_customers) AS peak
        FROM ({_HOURLY_BY_MONTH_FILTER}) GROUP BY ALL
    ), months AS (
        SELECT sale_month, coalesce(sum(revenue), 0) AS revenue,
               coalesce(sum(sale_count), 0)::BIGINT AS sale_count,
               coalesce(sum(peak) FILTER (sale_date IS NOT NULL), 0)::BIGINT AS peak_hour_customers
        FROM days FULL JOIN (SELECT 0 AS sale_month) USING (sale_month) GROUP BY ALL
    )
    SELECT sale_month, {_MONTH_LABEL}, revenue, sale_count,
           if(sale_count = 0, 0, revenue::DOUBLE / sale_count) AS avg_ticket, peak_hour_customers,
           {format_currency("revenue")} AS revenue_text,
           {format_integer("sale_count")} AS sale_count_text
    FROM months"""

DAILY_REVENUE = f"""
    SELECT sale_date, coalesce(sum(revenue), 0) AS revenue
    FROM ({HOURLY_SALES}) WHERE sale_date IS NOT NULL GROUP BY ALL"""

WEEKDAY_REVENUE = f"""
    SELECT sale_month, isodow(sale_date)::INT AS weekday_order, weekday_name,
           coalesce(sum(revenue), 0) AS revenue
    FROM ({_HOURLY_BY_MONTH_FILTER}) WHERE sale_date IS NOT NULL GROUP BY ALL"""

SALES_BY_HOUR = f"""
    SELECT sale_month, sale_hour, sum(sale_count)::BIGINT AS sale_count
    FROM ({_HOURLY_BY_MONTH_FILTER}) WHERE sale_date IS NOT NULL GROUP BY ALL"""

CUSTOMER_DASHBOARD = f"""
    SELECT *, {format_currency("vip_revenue")} AS vip_revenue_text
    FROM (
        SELECT count(*) AS customers, count(*) FILTER (segment = 'VIP') AS vip_customers,
               coalesce(sum(revenue) FILTER (segment = 'VIP'), 0) AS vip_revenue,
               avg(avg_ticket) AS avg_ticket
        FROM ({CUSTOMER_SEGMENTS}))"""

SEGMENT_SHARES = f"""
    SELECT segment, count(*) AS customers, count(*) / sum(count(*)) OVER () AS customer_share,
           coalesce(sum(revenue), 0) AS revenue
    FROM ({CUSTOMER_SEGMENTS}) GROUP BY segment"""

CUSTOMERS_BY_STATE = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, state)::INT AS line_no, state,
           count(*) AS customers
    FROM ({CUSTOMER_SEGMENTS}) WHERE state IS NOT NULL GROUP BY state"""

TOP_CUSTOMERS = f"""
    SELECT revenue_rank, customer_id, customer_name, state, revenue
    FROM ({CUSTOMER_SEGMENTS}) WHERE revenue_rank <= 10"""

TOP_TIER_CUSTOMERS = f"SELECT * FROM ({CUSTOMER_SEGMENTS}) WHERE segment = 'TOP_TIER'"

AVAILABLE_CATEGORIES = f"""
    SELECT DISTINCT category FROM ({PRICE_COMPETITIVENESS}) WHERE category IS NOT NULL"""

_PRICING_KPIS = """
    count(*) AS products, count(*) FILTER (our_price > competitor_max) AS dearer_than_all,
    count(*) FILTER (our_price < competitor_min) AS cheaper_than_all,
    avg(gap_vs_avg_pct) AS avg_gap_pct"""

PRICING_DASHBOARD = f"""
    WITH pricing AS ({PRICE_COMPETITIVENESS})
    SELECT 'category' AS scope, category, {_PRICING_KPIS}
    FROM pricing WHERE category IS NOT NULL GROUP BY category
    UNION ALL SELECT 'all', NULL, {_PRICING_KPIS} FROM pricing"""

PRODUCTS_BY_POSITION = f"""
    WITH pricing AS ({PRICE_COMPETITIVENESS}), selections AS (
        SELECT 'category' AS scope, category, price_position FROM pricing WHERE category IS NOT NULL
        UNION ALL SELECT 'all', NULL, price_position FROM pricing
    )
    SELECT scope, category, price_position, count(*) AS products,
           count(*) / sum(count(*)) OVER (PARTITION BY scope, category) AS product_share
    FROM selections GROUP BY scope, category, price_position"""

CATEGORY_PRICE_GAP = f"""
    SELECT category, avg(gap_vs_avg_pct) AS avg_gap_pct
    FROM ({PRICE_COMPETITIVENESS}) WHERE category IS NOT NULL GROUP BY category"""

PRICE_VOLUME_POINTS = f"""
    SELECT product_id, product_name, category, our_price, gap_vs_avg_pct, units, price_position,
           greatest(revenue, 1) AS weight
    FROM ({PRICE_COMPETITIVENESS})"""

PRICE_ALERTS = f"""
    SELECT product_id, product_name, category, our_price, competitor_max, gap_vs_avg_pct
    FROM ({PRICE_COMPETITIVENESS}) WHERE our_price > competitor_max"""
