"""DuckDB SQL over the lake tables for the expected output of the ingestion jobs."""

from tillhouse.plans.layers_sql import silver_sales_from
from tillhouse.sources.schemas import CORE_SOURCES

RAW_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{source.name}' AS table_name, count(*) AS rows_read, count(*) AS rows_stored,
               {len(source.columns)} AS column_count, true AS counts_match
        FROM {source.name}"""
    for source in CORE_SOURCES
)

DATABASE_CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{source.name}' AS table_name, count(*) AS rows_read, count(*) AS rows_stored,
               {" + ".join(f"count(*) - count({column})" for column in source.columns)}
                   AS null_cells,
               sum({source.price_column or "NULL"})::DECIMAL(38,2) AS money_total,
               max({source.time_column}) AS newest_at
        FROM {source.name}"""
    for source in CORE_SOURCES
)

_ISO_TIME = r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"

_PARSED_TIMESTAMPS = rf"""(
    SELECT * REPLACE (parsed AS sold_at), sold_at AS sold_at_text,
           CASE WHEN sold_at IS NULL THEN 'missing'
                WHEN parsed IS NULL THEN 'unreadable' ELSE 'ok' END AS time_status
    FROM (
        SELECT *, trim(sold_at, ' ') AS text,
               CASE WHEN regexp_full_match(text, '{_ISO_TIME}')
                         AND text[1:4] <> '0000' AND text[12:13] < '24'
                    THEN try_cast(regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
               END AS parsed
        FROM text_sales))"""

SILVER_TEXT_SALES = silver_sales_from(_PARSED_TIMESTAMPS, "sold_at_text", "time_status")
