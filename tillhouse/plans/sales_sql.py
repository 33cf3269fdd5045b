"""The sales and basket analyses as DuckDB SQL over the lake tables."""

from tillhouse.plans.layers_sql import (
    HOURLY_SALES,
    PRODUCT_SALES,
    REVENUE,
    SILVER_SALES,
    tier_of,
)
from tillhouse.plans.market_sql import CATALOGUE

DATED_SALES = f"{SILVER_SALES} WHERE sold_at IS NOT NULL"

HOURLY_ANOMALIES = f"""
    WITH sales AS ({DATED_SALES}), hours AS (
        SELECT sale_date, sale_hour::INT AS sale_hour, count(sold_at) AS sale_rows
        FROM (SELECT DISTINCT sale_date, unnest(range(24)) AS sale_hour FROM sales)
        LEFT JOIN sales USING (sale_date, sale_hour)
        GROUP BY ALL
    ), usual AS (
        SELECT *, median(sale_rows) OVER (PARTITION BY isodow(sale_date), sale_hour) AS usual_rows
        FROM hours
    )
    SELECT *, greatest(1, median(abs(sale_rows - usual_rows))
                              OVER (PARTITION BY isodow(sale_date), sale_hour)) AS spread,
           if(sale_rows > usual_rows, 'high', 'low') AS direction
    FROM usual QUALIFY abs(sale_rows - usual_rows) > 5 * spread"""

UNIQUE_CUSTOMERS_ROLLUP = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, *
        FROM (SELECT date_trunc('{grain}', sale_date)::DATE AS period_start,
                     count(DISTINCT customer_id) AS unique_customers
              FROM ({DATED_SALES}) GROUP BY ALL)
        JOIN (SELECT date_trunc('{grain}', sale_date)::DATE AS period_start,
                     sum(peak)::BIGINT AS peak_hour_customers, sum(total)::BIGINT AS customer_hours
              FROM (SELECT sale_date, max(unique_customers) AS peak, sum(unique_customers) AS total
                    FROM ({HOURLY_SALES}) GROUP BY ALL)
              GROUP BY ALL) USING (period_start)"""
    for grain in ("day", "month", "year")
)

SALES_CUBE = f"""
    SELECT coalesce(nullif(concat_ws('+', if(grouping(channel) = 0, 'channel', NULL),
                                          if(grouping(category) = 0, 'category', NULL),
                                          if(grouping(price_tier) = 0, 'price_tier', NULL)), ''),
                    'total') AS grouped_by,
           channel, category, price_tier, count(*) AS sale_rows, sum(revenue) AS revenue,
           sum(quantity)::BIGINT AS units, count(DISTINCT customer_id) AS unique_customers
    FROM ({SILVER_SALES})
    LEFT JOIN (SELECT *, {tier_of("list_price")} AS price_tier FROM ({CATALOGUE}))
         USING (product_id)
    GROUP BY CUBE (channel, category, price_tier) HAVING count(*) > 0"""

REVENUE_TREND = f"""
    WITH days AS (
        SELECT channel, sale_date, coalesce(sum(revenue), 0) AS revenue
        FROM ({DATED_SALES}) GROUP BY ALL
    ), sums AS (
        SELECT today.*,
               sum(past.revenue) FILTER (today.sale_date - past.sale_date < 7) AS revenue_7d,
               sum(past.revenue) FILTER (today.sale_date - past.sale_date BETWEEN 7 AND 13)
                   AS earlier,
               sum(past.revenue) FILTER (past.sale_date >= date_trunc('month', today.sale_date))
                   AS month_to_date
        FROM days today JOIN days past
          ON past.channel IS NOT DISTINCT FROM today.channel AND past.sale_date <= today.sale_date
        GROUP BY ALL
    )
    SELECT channel, sale_date, revenue, revenue_7d,
           CASE WHEN earlier > 0 THEN 100 * (revenue_7d - earlier)::DOUBLE / earlier END
               AS week_change_pct,
           month_to_date
    FROM sums"""

ABC_CLASSES = f"""
    SELECT product_id, revenue, revenue_rank, through::DOUBLE / total AS cumulative_share,
           CASE WHEN 100 * (through - revenue) < 80 * total THEN 'A'
                WHEN 100 * (through - revenue) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
    FROM (
        SELECT *, row_number() OVER ranking AS revenue_rank, sum(revenue) OVER ranking AS through,
               sum(revenue) OVER () AS total
        FROM ({PRODUCT_SALES}) WHERE product_id IS NOT NULL AND revenue > 0
        WINDOW ranking AS (ORDER BY revenue DESC, product_id))"""

DISCOUNTS_AND_RETURNS = f"""
    SELECT date_trunc('month', sale_date)::DATE AS month_start, category,
           sum(greatest(quantity, 0))::BIGINT AS units_sold,
           coalesce(sum(revenue) FILTER (quantity > 0), 0) AS gross_revenue,
           100 * (gross_revenue / sum(quantity * list_price) FILTER (quantity > 0) - 1)
               AS gap_vs_list_pct,
           -sum(least(quantity, 0))::BIGINT AS units_returned,
           100 * units_returned / nullif(units_sold, 0) AS return_pct
    FROM ({DATED_SALES}) JOIN ({CATALOGUE}) USING (product_id)
    WHERE revenue IS NOT NULL AND list_price > 0
    GROUP BY month_start, category"""

CHECKOUT_SUMMARY = f"""
    SELECT date_trunc('month', sale_date)::DATE AS month_start, channel,
           count(DISTINCT checkout) AS checkouts,
           count(DISTINCT checkout) FILTER (items > 1) AS multi_item_checkouts,
           count(*) / checkouts AS avg_items,
           sum(revenue) / count(DISTINCT checkout) FILTER (revenue IS NOT NULL) AS avg_value
    FROM (SELECT *, (customer_id, sold_at) AS checkout,
                 count(*) OVER (PARTITION BY customer_id, sold_at, channel) AS items
          FROM ({DATED_SALES}) WHERE customer_id IS NOT NULL)
    GROUP BY month_start, channel"""

_CHECKOUTS = """
    WITH RECURSIVE items AS (
        SELECT DISTINCT customer_id, sold_at, product_id FROM shop_sales
        WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL AND product_id IS NOT NULL
    ), counted AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS checkouts FROM items
    ), pairs AS (
        SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
               a.checkouts AS checkouts_a, b.checkouts AS checkouts_b
        FROM counted a JOIN counted b USING (customer_id, sold_at)
        WHERE a.product_id <> b.product_id
        GROUP BY ALL
    )"""

BOUGHT_TOGETHER = f"""
    {_CHECKOUTS}
    SELECT *, together * (SELECT count(DISTINCT (customer_id, sold_at)) FROM items)
              / (checkouts_a * checkouts_b) AS lift
    FROM pairs WHERE product_a < product_b AND together >= 3"""

PRODUCT_FAMILIES = f"""
    {_CHECKOUTS}, links AS (
        SELECT * FROM pairs
        WHERE together >= 3 AND 50 * together >= checkouts_a + checkouts_b - together
    ), reached AS (
        SELECT product_id, product_id AS origin FROM items
        UNION
        SELECT product_b, origin FROM reached JOIN links ON product_a = product_id
        WHERE origin < product_b
    )
    SELECT product_id, min(origin) AS family_id,
           count(*) OVER (PARTITION BY min(origin)) AS family_size
    FROM reached GROUP BY product_id"""

REVENUE_BRIDGE = f"""
    WITH months AS (
        SELECT product_id, date_trunc('month', sold_at)::DATE AS month_start,
               coalesce(sum(quantity) FILTER (quantity > 0), 0) AS q,
               coalesce(sum({REVENUE}) FILTER (quantity > 0), 0) AS r,
               coalesce(sum({REVENUE}) FILTER (quantity < 0), 0) AS back
        FROM shop_sales
        WHERE COLUMNS(['sold_at', 'product_id', 'quantity', 'unit_price']) IS NOT NULL
        GROUP BY ALL
    ), compared AS (
        SELECT product_id, month_start, old.r + old.back AS before, new.r + new.back AS now,
               coalesce(new.r, 0) - coalesce(old.r, 0) AS growth,
               coalesce(new.back, 0) - coalesce(old.back, 0) AS returns,
               (new.q - old.q) * (100 * old.r)::HUGEINT AS cents,
               CASE WHEN old.q > 0 AND new.q > 0
                    THEN (sign(cents) * ((2 * abs(cents) + old.q) // (2 * old.q)))::DECIMAL(36,0)
                         * 0.01 END AS volume
        FROM months new
        FULL JOIN (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start)
                   FROM months) old USING (product_id, month_start)
    )
    SELECT month_start, category, coalesce(sum(before), 0) AS previous_revenue,
           coalesce(sum(now), 0) AS revenue, coalesce(sum(volume), 0) AS volume_effect,
           coalesce(sum(growth - volume), 0) AS price_effect,
           coalesce(sum(growth) FILTER (volume IS NULL), 0) AS range_effect,
           sum(returns) AS returns_effect
    FROM compared
    LEFT JOIN (SELECT product_id, min(category) AS category FROM shop_products GROUP BY ALL)
         USING (product_id)
    WHERE month_start > (SELECT min(month_start) FROM months)
      AND month_start <= (SELECT max(month_start) FROM months)
    GROUP BY ALL"""
