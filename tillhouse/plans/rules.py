"""Data quality and source freshness rule definitions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.functions.calendar import WEEKDAY_NAMES
from tillhouse.functions.labels import CHANNELS, PRICE_POSITIONS, PRICE_TIERS, SEGMENTS
from tillhouse.operators.quality import (
    ACCEPTED_VALUES,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    WARN,
    FreshnessRule,
    Rule,
)

# Only the price gap columns are nullable: they are undefined when the reference price is zero.
OPTIONAL_COLUMNS = ("gap_vs_avg_pct", "gap_vs_min_pct")

KEY_AND_VALUE_RULES = (
    Rule("shop_sales", "sale_id", UNIQUE),
    Rule("shop_sales", "channel", ACCEPTED_VALUES, CHANNELS),
    Rule("shop_customers", "customer_id", UNIQUE),
    Rule("shop_products", "product_id", UNIQUE),
    Rule("bronze_sales", "sale_id", UNIQUE),
    Rule("bronze_sales", "channel", ACCEPTED_VALUES, CHANNELS),
    Rule("bronze_customers", "customer_id", UNIQUE),
    Rule("bronze_products", "product_id", UNIQUE),
    Rule("silver_sales", "sale_id", UNIQUE),
    Rule("silver_sales", "channel", ACCEPTED_VALUES, CHANNELS),
    Rule("silver_sales", "customer_id", RELATIONSHIPS, parent="silver_customers"),
    # Warn only: point-of-sale terminals are known to sell products not yet in the catalog.
    Rule(
        "silver_sales",
        "product_id",
        RELATIONSHIPS,
        parent="silver_products",
        severity=WARN,
    ),
    Rule("silver_customers", "customer_id", UNIQUE),
    Rule("silver_products", "product_id", UNIQUE),
    Rule("silver_products", "price_tier", ACCEPTED_VALUES, PRICE_TIERS),
    Rule(
        "silver_competitor_prices",
        "product_id",
        RELATIONSHIPS,
        parent="silver_products",
    ),
    Rule("hourly_sales", "weekday_name", ACCEPTED_VALUES, WEEKDAY_NAMES),
    Rule("customer_segments", "customer_id", UNIQUE),
    Rule("customer_segments", "segment", ACCEPTED_VALUES, SEGMENTS),
    Rule("price_competitiveness", "product_id", UNIQUE),
    Rule("price_competitiveness", "price_position", ACCEPTED_VALUES, PRICE_POSITIONS),
)

PRICE_FRESHNESS = FreshnessRule("competitor_prices", "collected_at", 12, 48)
FRESHNESS_RULES = (
    FreshnessRule("shop_sales", "sold_at", 6, 24),
    FreshnessRule("shop_customers", "registered_at", 24, 72),
    FreshnessRule("shop_products", "created_at", 24, 72),
    PRICE_FRESHNESS,
)


def rules_for(table_dfs: Mapping[str, DataFrame]) -> list[Rule]:
    """Return the not-null, key and value rules for the given tables."""
    not_null_rules = [
        Rule(name, column, NOT_NULL)
        for name, df in table_dfs.items()
        for column in df.columns
        if column not in OPTIONAL_COLUMNS
    ]
    return not_null_rules + [
        rule for rule in KEY_AND_VALUE_RULES if rule.table in table_dfs
    ]
