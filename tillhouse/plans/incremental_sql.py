"""DuckDB SQL for the incremental loads, replaying each batch in load order."""

from tillhouse.plans.layers_sql import REVENUE, hourly_sales_from, silver_sales_from


def replay_runs_cte(lookback_hours: int = 0) -> str:
    """Build the CTEs ``loads``, ``states`` (sales after each run) and ``stored`` (final state)."""
    return f"""
    WITH RECURSIVE loads AS (
        SELECT load_no, row_number() OVER (ORDER BY load_no)::INT AS run_no
        FROM sales_arrivals GROUP BY load_no
    ), steps AS (
        -- One row that is no sale keeps the replay going while the table is empty.
        (SELECT 0 AS run_no, true AS is_sale, * FROM shop_sales
         UNION ALL BY NAME SELECT 0 AS run_no, false AS is_sale)
        UNION ALL (
            WITH run AS (
                SELECT * FROM (SELECT max(run_no) + 1 AS run_no, max(sold_at) AS mark FROM steps)
                JOIN loads USING (run_no)
            ), batch AS (
                SELECT run_no, true AS is_sale, sales_arrivals.* EXCLUDE (load_no)
                FROM sales_arrivals JOIN run USING (load_no)
                WHERE mark IS NULL OR sold_at > mark - INTERVAL {lookback_hours} HOUR
            )
            SELECT steps.* REPLACE (run.run_no AS run_no)
            FROM steps JOIN run ON run.run_no = steps.run_no + 1
            ANTI JOIN batch ON batch.sale_id = steps.sale_id
            UNION ALL SELECT * FROM batch)
    ), states AS (
        SELECT * FROM steps WHERE is_sale
    ), stored AS (
        SELECT * FROM states WHERE run_no = (SELECT count(*) FROM loads)
    )"""


SALES_AFTER_LOADS = f"{replay_runs_cte()} {silver_sales_from('stored')}"

SALES_AFTER_LOOKBACK_LOADS = f"""
    {replay_runs_cte(lookback_hours=72)}
    SELECT sale_id, customer_id, product_id, quantity, sale_price, sold_at, channel, revenue
    FROM ({silver_sales_from("stored")})"""

HOURLY_SALES_AFTER_LOADS = f"""
    {replay_runs_cte()}
    SELECT * EXCLUDE (sale_year, sale_month, sale_day, weekday_name)
    FROM ({hourly_sales_from("stored")})"""

LOAD_AUDIT = f"""
    {replay_runs_cte()}, runs AS (
        SELECT load_no, run_no,
               (SELECT max(sold_at) FROM states WHERE run_no = loads.run_no - 1) AS mark,
               (SELECT count(*) FROM states WHERE run_no = loads.run_no - 1) AS rows_before,
               (SELECT count(*) FROM states WHERE run_no = loads.run_no) AS rows_stored
        FROM loads
    )
    SELECT load_no, mark AS high_water_mark, count(*) AS rows_offered,
           count(*) FILTER (mark IS NULL OR sold_at > mark) AS rows_taken,
           count(*) FILTER (mark IS NOT NULL AND sold_at IS NULL) AS rows_undated,
           count(*) FILTER (sold_at = mark) AS rows_tied,
           count(*) FILTER (sold_at < mark) AS rows_late,
           rows_before + rows_taken - rows_stored AS rows_replaced, rows_stored,
           count(DISTINCT sale_id) FILTER (is_sale IS NULL) AS sales_lost
    FROM sales_arrivals JOIN runs USING (load_no)
    LEFT JOIN (SELECT DISTINCT run_no, sale_id, is_sale FROM states) USING (run_no, sale_id)
    GROUP BY load_no, mark, rows_before, rows_stored"""

RESTATED_DAYS = f"""
    {replay_runs_cte()}, repaired AS (
        FROM (FROM sales_arrivals UNION ALL BY NAME FROM shop_sales)
        QUALIFY sale_id IS NULL
             OR load_no IS NOT DISTINCT FROM max(load_no) OVER (PARTITION BY sale_id)
    )
    SELECT sold_at::DATE AS sale_date,
           count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
           coalesce(sum({REVENUE}) FILTER (NOT is_after), 0) AS revenue_before,
           coalesce(sum({REVENUE}) FILTER (is_after), 0) AS revenue_after,
           count(DISTINCT sale_id) FILTER (was_stored IS NULL) AS sales_recovered
    FROM (SELECT false AS is_after, * FROM stored
          UNION ALL BY NAME SELECT true AS is_after, * FROM repaired)
    LEFT JOIN (SELECT DISTINCT sale_id, true AS was_stored FROM stored) USING (sale_id)
    GROUP BY sale_date"""
