"""Specs for all warehouse tables that the jobs maintain."""

from datetime import date

from tillhouse.operators.history import LISTING_KEY
from tillhouse.sources.warehouse import TableSpec

RAW = "raw"

_PRICE_VERSION = (*LISTING_KEY, "valid_from")

SILVER_SALES = TableSpec(
    "silver", "silver_sales", ("sale_id",), ("sale_year", "sale_month")
)
SILVER_CUSTOMERS = TableSpec("silver", "silver_customers")
SILVER_PRODUCTS = TableSpec("silver", "silver_products")
SILVER_PRICES = TableSpec("silver", "silver_competitor_prices")
SILVER_TEXT_SALES = TableSpec("silver", "silver_text_sales")
ACCEPTED_SALES = TableSpec("silver", "accepted_sales")

HOURLY_SALES = TableSpec("gold_sales", "hourly_sales")
CUSTOMER_SEGMENTS = TableSpec("gold_cs", "customer_segments")
PRICE_COMPETITIVENESS = TableSpec("gold_pricing", "price_competitiveness")
MARTS = (HOURLY_SALES, CUSTOMER_SEGMENTS, PRICE_COMPETITIVENESS)
CUSTOMER_SKETCHES = TableSpec("gold_sales", "daily_customer_sketches")

PRICE_HISTORY = TableSpec("snapshots", "price_history", _PRICE_VERSION)
DAILY_PRICE_HISTORY = TableSpec("snapshots", "daily_price_history")

REJECTED_SALES = TableSpec("quarantine", "rejected_sales")
UNREADABLE_SALES = TableSpec("quarantine", "unreadable_text_sales")
SALES_WITHOUT_ID = TableSpec("quarantine", "sales_without_id")

PRICING_EXPORT = TableSpec("exports", "formatted_pricing")

STREAMED_SALES_FOLDER = "streams/silver_sales"
CURRENT_SALES = TableSpec("streams", "current_sales", ("sale_id",))
LIVE_HOURLY_SALES = TableSpec("streams", "hourly_sales", ("hour_start",))
LIVE_SEGMENTS = TableSpec("streams", "customer_segments", ("customer_id",))
DELIVERY_CHECKS = TableSpec("streams", "delivery_checks", ("load_no",))
LIVE_PRICE_HISTORY = TableSpec("streams", "price_history", _PRICE_VERSION)
PRICE_ALERTS = TableSpec("streams", "price_alerts", ("product_id",))
SALES_VS_PRICES = TableSpec("streams", "sales_vs_prices", ("product_id", "sale_date"))

# State tables that the streaming jobs need to handle late-arriving rows.
HOURLY_IDS = {
    column: TableSpec("streams", f"hourly_{column}s", internal=True)
    for column in ("sale_id", "customer_id")
}
PRICE_JOURNAL = TableSpec("streams", "price_journal", internal=True)
CURRENT_PRICES = TableSpec("streams", "current_prices", LISTING_KEY, internal=True)
PRODUCT_DAYS = TableSpec("streams", "product_days", internal=True)

RUN_LOG = TableSpec("operations", "run_log")
MART_CHECKS = TableSpec("operations", "mart_checks", ("run_no",))
ROUTINE_CHECKS = TableSpec("operations", "routine_checks")

# Tables written incrementally by appending batches.
APPEND_TABLES = (
    SILVER_SALES,
    PRICE_HISTORY,
    SALES_WITHOUT_ID,
    CURRENT_SALES,
    LIVE_HOURLY_SALES,
    LIVE_SEGMENTS,
    DELIVERY_CHECKS,
    LIVE_PRICE_HISTORY,
    PRICE_ALERTS,
    SALES_VS_PRICES,
    *HOURLY_IDS.values(),
    PRICE_JOURNAL,
    CURRENT_PRICES,
    PRODUCT_DAYS,
    RUN_LOG,
    MART_CHECKS,
)


def daily_report_spec(report_date: date) -> TableSpec:
    """Return the table spec for the given date's report, partitioned by section."""
    return TableSpec(
        "reports", f"daily_{report_date:%Y_%m_%d}", partition_by=("section",)
    )
