"""Schemas for all source tables in the lake.

All columns are nullable and no key is assumed, so that invalid rows reach the data quality checks.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
PRICE = DecimalType(18, 2)
TEXT = StringType()
TIME = TimestampNTZType()


@dataclass(frozen=True, eq=False)
class Source:
    """A lake table's name and column types. The first column is the ID column."""

    name: str
    types: dict[str, DataType]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def time_column(self) -> str | None:
        return self._first_of(TIME)

    @property
    def price_column(self) -> str | None:
        return self._first_of(PRICE)

    def _first_of(self, target: DataType) -> str | None:
        return next(
            (name for name, data_type in self.types.items() if data_type == target),
            None,
        )


SALES = Source(
    "shop_sales",
    {
        "sale_id": ID,
        "sold_at": TIME,
        "customer_id": ID,
        "product_id": ID,
        "channel": TEXT,
        "quantity": INTEGER,
        "unit_price": PRICE,
    },
)
CUSTOMERS = Source(
    "shop_customers",
    {
        "customer_id": ID,
        "customer_name": TEXT,
        "state": TEXT,
        "country": TEXT,
        "registered_at": TIME,
    },
)
PRODUCTS = Source(
    "shop_products",
    {
        "product_id": ID,
        "product_name": TEXT,
        "category": TEXT,
        "brand": TEXT,
        "list_price": PRICE,
        "created_at": TIME,
    },
)
COMPETITOR_PRICES = Source(
    "competitor_prices",
    {
        "product_id": ID,
        "competitor": TEXT,
        "competitor_price": PRICE,
        "collected_at": TIME,
    },
)

# The four source tables that the warehouse layers are built from.
CORE_SOURCES = (SALES, CUSTOMERS, PRODUCTS, COMPETITOR_PRICES)

# Incremental sales that arrive after the initial load, in numbered deliveries.
SALES_ARRIVALS = Source("sales_arrivals", {**SALES.types, "load_no": INTEGER})

# A sales export with IDs and timestamps stored as strings.
TEXT_SALES = Source(
    "text_sales",
    {
        **SALES.types,
        "sale_id": TEXT,
        "sold_at": TEXT,
        "customer_id": TEXT,
        "product_id": TEXT,
    },
)

# History of our own list prices. Each is valid until the product's next `valid_from`.
LIST_PRICE_HISTORY = Source(
    "list_price_history", {"product_id": ID, "list_price": PRICE, "valid_from": TIME}
)

# Ad hoc SQL statements submitted against the marts.
MART_REQUESTS = Source("mart_requests", {"request_id": ID, "sql_text": TEXT})
