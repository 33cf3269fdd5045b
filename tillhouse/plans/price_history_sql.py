"""DuckDB SQL over the lake tables for the price histories."""

COMPLETE_PRICES = """
    SELECT * FROM competitor_prices
    WHERE product_id IS NOT NULL AND competitor IS NOT NULL AND collected_at IS NOT NULL"""


def price_versions_from(observations_sql: str) -> str:
    """Build a query for SCD Type 2 price versions from observations effective at ``valid_from``."""
    return f"""
    SELECT *, row_number() OVER listing::INT AS version_no,
           lead(valid_from) OVER listing AS valid_to
    FROM (
        SELECT * FROM (
            SELECT * FROM ({observations_sql})
            QUALIFY row_number() OVER (PARTITION BY product_id, competitor, valid_from
                                       ORDER BY collected_at DESC, competitor_price DESC) = 1)
        WINDOW seen AS (PARTITION BY product_id, competitor ORDER BY valid_from)
        QUALIFY row_number() OVER seen = 1
             OR competitor_price IS DISTINCT FROM lag(competitor_price) OVER seen)
    WINDOW listing AS (PARTITION BY product_id, competitor ORDER BY valid_from)"""


_SNAPSHOT_OBSERVATIONS = f"""
    SELECT * FROM ({COMPLETE_PRICES})
    JOIN generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2025-07-01', INTERVAL 3 MONTH)
         runs(valid_from) ON collected_at < valid_from"""

QUARTERLY_PRICE_HISTORY = f"""
    SELECT product_id, competitor, competitor_price, collected_at,
           md5(concat_ws('|', product_id, competitor, valid_from)) AS version_id,
           valid_from AS updated_at, valid_from, valid_to
    FROM ({price_versions_from(_SNAPSHOT_OBSERVATIONS)})"""

_DAILY_OBSERVATIONS = f"""
    SELECT *, (collected_at::DATE + 1)::TIMESTAMP AS valid_from FROM ({COMPLETE_PRICES})"""

DAILY_PRICE_HISTORY = f"""
    SELECT product_id, competitor, version_no, competitor_price, collected_at, valid_from, valid_to
    FROM ({price_versions_from(_DAILY_OBSERVATIONS)})"""

PRICES_AT_YEAR_START = f"""
    SELECT * FROM ({DAILY_PRICE_HISTORY}) WHERE collected_at < '2025-01-01'
    QUALIFY version_no = max(version_no) OVER (PARTITION BY product_id, competitor)"""
