"""DuckDB SQL that computes the scheduled job's run log from the lake tables."""

from tillhouse.plans.incremental_sql import replay_runs_cte
from tillhouse.plans.layers_sql import (
    customer_revenue_from,
    hourly_sales_from,
    price_competitiveness_from,
)

_SALES = "(SELECT * FROM states WHERE states.run_no = runs.run_no)"

RUN_LOG = f"""
    {replay_runs_cte()}
    SELECT run_no,
           (SELECT count(*) FROM {_SALES}) AS sales_rows,
           (SELECT count(*) FROM ({hourly_sales_from(_SALES)})) AS hourly_rows,
           (SELECT sum(revenue) FROM ({hourly_sales_from(_SALES)})) AS revenue,
           (SELECT count(*) FROM ({customer_revenue_from(_SALES)}) buyer
            WHERE buyer.revenue >= 10000) AS vip_customers,
           (SELECT sum(product.revenue) FROM ({price_competitiveness_from(_SALES)}) product)
               AS pricing_revenue
    FROM (SELECT 0 AS run_no UNION ALL SELECT run_no FROM loads) runs"""
