"""DuckDB SQL over the lake tables for the competitor price analyses."""

from tillhouse.plans.layers_sql import (
    BENCHMARKS,
    GAP_VS_AVERAGE,
    POSITION,
    PRODUCT_SALES,
    REVENUE,
)
from tillhouse.plans.price_history_sql import COMPLETE_PRICES

USABLE_PRICES = f"{COMPLETE_PRICES} AND competitor_price > 0"

_LATEST_PRICE_FILTER = """
    QUALIFY row_number() OVER (PARTITION BY product_id, competitor
                               ORDER BY collected_at DESC, competitor_price DESC) = 1"""

CURRENT_PRICES = f"{USABLE_PRICES} {_LATEST_PRICE_FILTER}"

CATALOGUE = """
    SELECT product_id, max(list_price) AS list_price, min(category) AS category
    FROM shop_products WHERE product_id IS NOT NULL GROUP BY product_id"""

CURRENT_PRICE_POSITION = f"""
    SELECT product_id, list_price AS our_price, count(*) AS competitor_count, {BENCHMARKS},
           {GAP_VS_AVERAGE} AS gap_vs_avg_pct, {POSITION} AS price_position
    FROM (SELECT DISTINCT product_id, list_price FROM shop_products)
    JOIN ({CURRENT_PRICES}) USING (product_id)
    GROUP BY product_id, list_price"""

SALES_VS_MARKET_PRICE = f"""
    WITH known AS (
        SELECT product_id, sold_at, competitor_price
        FROM (SELECT DISTINCT product_id, sold_at FROM shop_sales)
        JOIN ({USABLE_PRICES}) USING (product_id)
        WHERE collected_at <= sold_at
        QUALIFY row_number() OVER (PARTITION BY product_id, sold_at, competitor
                                   ORDER BY collected_at DESC, competitor_price DESC) = 1
    ), market AS (
        SELECT product_id, sold_at, count(*) AS competitors, min(competitor_price) AS market_min
        FROM known GROUP BY ALL
    )
    SELECT sale_id, sold_at, product_id, unit_price AS sale_price,
           coalesce(competitors, 0) AS competitor_count, market_min,
           100 * (unit_price - market_min)::DOUBLE / market_min AS gap_vs_min_pct
    FROM shop_sales LEFT JOIN market USING (product_id, sold_at)"""

PRICE_MOVES = f"""
    WITH observed AS (
        SELECT competitor, collected_at, max(competitor_price) AS price,
               lag(max(competitor_price))
                   OVER (PARTITION BY product_id, competitor ORDER BY collected_at) AS earlier
        FROM ({USABLE_PRICES}) GROUP BY product_id, competitor, collected_at
    )
    SELECT competitor, date_trunc('month', collected_at)::DATE AS month_start,
           count(*) AS observations, count(*) FILTER (price > earlier) AS raises,
           count(*) FILTER (price < earlier) AS cuts,
           avg(100 * abs(price - earlier)::DOUBLE / earlier) FILTER (price <> earlier)
               AS avg_move_pct
    FROM observed GROUP BY ALL"""

UNDERCUTTING = f"""
    SELECT competitor, category, count(*) AS products,
           count(*) FILTER (competitor_price < list_price) AS cheaper_than_us,
           count(*) FILTER (place = 1) AS lowest_in_market,
           avg(100 * competitor_price::DOUBLE / list_price) AS avg_price_index
    FROM (SELECT *, rank() OVER (PARTITION BY product_id ORDER BY competitor_price) AS place
          FROM ({CURRENT_PRICES}))
    JOIN ({CATALOGUE}) USING (product_id)
    WHERE list_price > 0
    GROUP BY ALL"""

PRICE_OUTLIERS = """
    WITH usual AS (
        SELECT product_id, median(competitor_price::DECIMAL(28,3)) AS middle
        FROM competitor_prices WHERE competitor_price > 0
        GROUP BY product_id HAVING count(*) >= 5
    )
    SELECT product_id, competitor, competitor_price, collected_at, middle::DOUBLE AS median_price,
           if(competitor_price > middle, 'high', 'low') AS direction
    FROM competitor_prices JOIN usual USING (product_id)
    WHERE competitor_price > 3 * middle OR 3 * competitor_price < middle"""

FEED_FRESHNESS = f"""
    WITH ages AS (
        SELECT competitor, max(collected_at) AS seen_at,
               epoch(TIMESTAMP '2025-07-01 08:00:00' - seen_at) / 3600 AS age
        FROM ({COMPLETE_PRICES}) SEMI JOIN shop_products USING (product_id)
        WHERE competitor_price IS NOT NULL
        GROUP BY product_id, competitor
    )
    SELECT competitor, max(seen_at) AS newest_at, count(*) FILTER (age <= 12) AS products_pass,
           count(*) FILTER (age > 12 AND age <= 48) AS products_warn,
           count(*) FILTER (age > 48) AS products_error,
           (SELECT count(DISTINCT product_id) FROM shop_products) - count(*) AS products_unseen
    FROM ages GROUP BY competitor"""

CATALOGUE_COVERAGE = f"""
    SELECT category, count(*) AS products, count(*) FILTER (NOT is_sold) AS unsold_products,
           count(*) FILTER (NOT is_priced) AS unpriced_products,
           coalesce(sum(earned), 0) AS revenue,
           coalesce(sum(earned) FILTER (NOT is_priced), 0) AS unpriced_revenue
    FROM (
        SELECT category, revenue AS earned, sold.product_id IS NOT NULL AS is_sold,
               EXISTS (FROM competitor_prices
                       WHERE product_id = listed.product_id AND competitor_price IS NOT NULL)
                   AS is_priced
        FROM ({CATALOGUE}) listed LEFT JOIN ({PRODUCT_SALES}) sold USING (product_id))
    GROUP BY category"""

REPRICING_SUGGESTIONS = f"""
    SELECT *, (recent_units * (our_price - suggested_price))::DECIMAL(38,2) AS cost_of_cut
    FROM (
        SELECT product_id, list_price AS our_price, max(competitor_price) AS suggested_price,
               100 * (suggested_price - list_price)::DOUBLE / list_price AS change_pct,
               (SELECT coalesce(sum(quantity), 0)::BIGINT FROM shop_sales
                WHERE product_id = listed.product_id
                  AND sold_at::DATE BETWEEN '2025-06-03' AND '2025-06-30') AS recent_units
        FROM ({CATALOGUE}) listed
        JOIN ({USABLE_PRICES} AND collected_at < '2025-07-01' {_LATEST_PRICE_FILTER}) USING (product_id)
        GROUP BY product_id, list_price HAVING list_price > suggested_price)"""

POSITION_PERIODS = f"""
    WITH ours AS (
        FROM list_price_history WHERE COLUMNS(*) IS NOT NULL AND list_price > 0
    ), theirs AS (
        FROM competitor_prices WHERE COLUMNS(*) IS NOT NULL AND competitor_price > 0
    ), positions AS (
        SELECT product_id, moment, {POSITION} AS price_position
        FROM (SELECT product_id, valid_from AS moment FROM ours
              UNION SELECT product_id, collected_at FROM theirs)
        JOIN (SELECT DISTINCT product_id, competitor FROM theirs) USING (product_id)
        ASOF JOIN (SELECT product_id, valid_from AS moment, max(list_price) AS list_price
                   FROM ours GROUP BY ALL) USING (product_id, moment)
        ASOF JOIN (SELECT product_id, competitor, collected_at AS moment,
                          max(competitor_price) AS competitor_price
                   FROM theirs GROUP BY ALL) USING (product_id, competitor, moment)
        GROUP BY product_id, moment, list_price
    ), periods AS (
        SELECT product_id, moment AS valid_from,
               lead(moment) OVER (PARTITION BY product_id ORDER BY moment) AS valid_to,
               price_position
        FROM (FROM positions
              QUALIFY price_position IS DISTINCT FROM
                      lag(price_position) OVER (PARTITION BY product_id ORDER BY moment))
    )
    SELECT periods.*, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum({REVENUE}), 0) AS revenue
    FROM periods LEFT JOIN shop_sales
         ON shop_sales.product_id = periods.product_id
        AND sold_at >= valid_from AND sold_at < coalesce(valid_to, 'infinity')
    GROUP BY ALL"""
