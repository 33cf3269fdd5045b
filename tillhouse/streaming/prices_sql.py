"""DuckDB SQL over the lake tables for the expected final output of the price streams."""

from tillhouse.plans.market_sql import CATALOGUE, CURRENT_PRICES
from tillhouse.plans.price_history_sql import COMPLETE_PRICES, price_versions_from

OBSERVED_PRICE_HISTORY = f"""
    SELECT product_id, competitor, competitor_price, valid_from, valid_to
    FROM ({price_versions_from(f"SELECT *, collected_at AS valid_from FROM ({COMPLETE_PRICES})")})"""

CURRENT_ALERTS = f"""
    SELECT product_id, list_price AS our_price, count(*) AS competitor_count,
           max(competitor_price) AS competitor_max, max(collected_at) AS last_collected_at
    FROM ({CATALOGUE}) JOIN ({CURRENT_PRICES}) USING (product_id)
    GROUP BY product_id, list_price HAVING list_price > competitor_max"""

SALES_VS_PRICES = """
    WITH market AS (
        SELECT product_id, collected_at::DATE AS sale_date, count(*) AS observations,
               min(competitor_price) AS market_min
        FROM competitor_prices WHERE competitor_price > 0 GROUP BY ALL
    )
    SELECT product_id, sale_date, count(*) AS sale_rows, observations, market_min,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(quantity) FILTER (unit_price > market_min), 0)::BIGINT AS units_above_market
    FROM (SELECT *, sold_at::DATE AS sale_date FROM shop_sales)
    JOIN market USING (product_id, sale_date)
    GROUP BY ALL"""
