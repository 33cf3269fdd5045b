"""Expected results of a routine pipeline run as DuckDB SQL over the lake tables."""

from tillhouse.plans.incremental_sql import replay_runs_cte
from tillhouse.plans.quality_sql import MODELS, QUALITY_REPORT

_MODELS_WITH_REVENUE = (
    "silver_sales",
    "hourly_sales",
    "customer_segments",
    "price_competitiveness",
)

_METRICS = " UNION ALL ".join(
    f"""SELECT '{name}' AS model, count(*) AS row_count,
               {"sum(revenue)" if name in _MODELS_WITH_REVENUE else "NULL"}::DECIMAL(38,2) AS revenue,
               {"avg(gap_vs_avg_pct)" if name == "price_competitiveness" else "NULL"}::DOUBLE
                   AS avg_gap_pct
        FROM ({query})"""
    for name, query in MODELS.items()
    if not name.startswith("bronze")
)

MODEL_METRICS = f"""
    WITH loaded AS MATERIALIZED ({replay_runs_cte()} SELECT * EXCLUDE (run_no, is_sale) FROM stored)
    FROM (
        WITH shop_sales AS (FROM loaded)
        FROM ({_METRICS}) JOIN (
            SELECT table_name AS model, sum(failures)::BIGINT AS check_failures
            FROM ({QUALITY_REPORT}) GROUP BY model
        ) USING (model))"""
