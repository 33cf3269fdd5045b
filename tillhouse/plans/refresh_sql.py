"""Expected results of the layer refresh jobs as DuckDB SQL over the lake tables."""

from tillhouse.plans import layers_sql as layers

MODEL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{model}' AS model, count(*) AS row_count,
               sum({revenue_expr})::DECIMAL(38,2) AS revenue
        FROM ({query})"""
    for layer, model, query, revenue_expr in [
        ("bronze", "bronze_sales", "FROM shop_sales", "NULL"),
        ("bronze", "bronze_customers", "FROM shop_customers", "NULL"),
        ("bronze", "bronze_products", "FROM shop_products", "NULL"),
        ("bronze", "bronze_competitor_prices", "FROM competitor_prices", "NULL"),
        ("silver", "silver_sales", layers.SILVER_SALES, "revenue"),
        ("silver", "silver_customers", layers.SILVER_CUSTOMERS, "NULL"),
        ("silver", "silver_products", layers.SILVER_PRODUCTS, "NULL"),
        ("silver", "silver_competitor_prices", layers.SILVER_COMPETITOR_PRICES, "NULL"),
        ("gold", "hourly_sales", layers.HOURLY_SALES, "revenue"),
        ("gold", "customer_segments", layers.CUSTOMER_SEGMENTS, "revenue"),
        ("gold", "price_competitiveness", layers.PRICE_COMPETITIVENESS, "revenue"),
    ]
)

SEGMENT_CHANGES = f"""
    SELECT {layers.segment_of("buyer.revenue")} AS segment_before,
           {layers.segment_of("buyer.revenue", vip=15_000)} AS segment_after,
           count(*) AS customers, sum(buyer.revenue) AS revenue
    FROM ({layers.CUSTOMER_REVENUE}) buyer
    GROUP BY ALL"""
