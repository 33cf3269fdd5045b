"""Synthetic shop data covering the edge cases that the source tables allow.

Every column contains nulls, rows and ids are duplicated, and values include boundary cases and
ties. Each key is skewed, with one hot value accounting for about a third of its table.
"""

import random
from datetime import datetime, timedelta

from tillhouse.sources.schemas import (
    COMPETITOR_PRICES,
    CUSTOMERS,
    LIST_PRICE_HISTORY,
    PRODUCTS,
    SALES,
    SALES_ARRIVALS,
    TEXT_SALES,
    Source,
)

NAMES = [
    "Ana",
    " ana",
    "",
    "José",
    "Jose\u0301",
    "\uff21",
    "\U0001f6d2",
    'a|"b"\n',
    "x" * 900,
]
CHANNELS = ["ecommerce"] * 4 + ["loja_fisica"] * 3 + ["Ecommerce", "ecommerce ", ""]
COMPETITORS = ["Alfa", "Beta", "Gama", "Delta", "alfa", ""]
PRICES = [-5, 0, 0.01, 19.9, 99.99, 100, 300, 499.99, 500, 500.01, 1000, 1000.01, 2500]

# Period boundaries, and local times that DST transitions skip or repeat in some time zones.
EDGE_CASE_TIMESTAMPS = [
    "2024-02-29 23:59:59.999999",
    "2024-03-10 02:30:00",
    "2024-10-01 00:00:00",
    "2024-11-03 01:30:00",
    "2024-12-31 23:59:59",
    "2025-01-01 00:00:00",
    "2025-06-29 08:00:00",
    "2025-06-30 20:00:00",
]
PEAK_TIMESTAMP = "2024-11-29 10:00:00"

TIMESTAMP_STRINGS = [
    "2024-05-06 07:08:09",
    "2024-03-10T02:30:00.5",
    " 2024-05-06T23:59:59.123456Z ",
    "2024-05-06 07:08:09-03:00",
    "2024-02-29",
    "2023-02-29",
    "2024-05-06 24:00:00",
    "2024-05-06 07:08",
    "2024-05-06 07:08:09.1234567",
    "2024-05-06Z",
    "2024-05-06\n",
    "0000-00-00 00:00:00",
    "06/05/2024",
    "ontem",
    "",
]


def generate_synthetic_tables(seed: int = 0) -> dict[Source, list[tuple]]:
    rng = random.Random(seed)

    def skewed_key(hot_key: int, max_key: int) -> int:
        return hot_key if rng.random() < 1 / 3 else rng.randint(1, max_key)

    def random_timestamp(
        start: datetime = datetime(2024, 1, 1), days: int = 546
    ) -> str:
        if rng.random() < 0.2:
            return rng.choice(EDGE_CASE_TIMESTAMPS)
        return str(start + timedelta(minutes=30 * rng.randrange(48 * days)))

    def random_sale(sold_at: str, customer_id: int, max_sale_id: int = 1500) -> tuple:
        amounts = rng.choice([-2, 0, 1, 1, 2, 5, 10]), rng.choice(PRICES)
        return (
            skewed_key(7, max_sale_id),
            sold_at,
            customer_id,
            skewed_key(3, 90),
            rng.choice(CHANNELS),
            *amounts,
        )

    def add_nulls_and_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = [
            tuple(None if rng.random() < 0.04 else value for value in row)
            for row in rows
        ]
        rows += [*rng.sample(rows, len(rows) // 10), (None,) * len(rows[0])]
        return rng.sample(rows, len(rows))

    checkouts = [
        (random_timestamp(), skewed_key(1, 120), rng.randint(1, 4)) for _ in range(350)
    ]
    checkouts += [
        (PEAK_TIMESTAMP, 1, 250),
        (PEAK_TIMESTAMP, 2, 90),
        (PEAK_TIMESTAMP, 3, 80),
        (random_timestamp(), 1, 80),
    ]
    arrivals = [
        (*row, load_no)
        for load_no in (2, 3, 7)
        for window_start in [datetime(2025, 6, 20) + timedelta(days=4 * load_no)]
        for row in add_nulls_and_duplicates(
            [
                random_sale(random_timestamp(window_start, 9), skewed_key(1, 130), 2500)
                for _ in range(90)
            ]
        )
    ]
    customers = [
        (
            skewed_key(9, 110),
            rng.choice(NAMES),
            rng.choice(["SP", "sp", "RJ", ""]),
            "Brasil",
            random_timestamp(),
        )
        for _ in range(200)
    ]
    products = [
        (
            skewed_key(5, 80),
            *rng.choices(NAMES, k=3),
            rng.choice(PRICES),
            random_timestamp(),
        )
        for _ in range(160)
    ]
    competitor_prices = [
        (
            product_id,
            rng.choice(COMPETITORS),
            rng.choice(price_choices),
            random_timestamp(),
        )
        for product_id in (skewed_key(3, 70) for _ in range(1000))
        for price_choices in [PRICES[product_id % 12 :][: 1 + product_id % 5]]
    ]
    text_sales = [
        (
            f"V{n % 50}",
            rng.choice(TIMESTAMP_STRINGS),
            "c1",
            "P-1",
            *random_sale(PEAK_TIMESTAMP, 1)[4:],
        )
        for n in range(120)
    ]
    return {
        SALES: add_nulls_and_duplicates(
            [
                random_sale(sold_at, customer_id)
                for sold_at, customer_id, size in checkouts
                for _ in range(size)
            ]
        ),
        SALES_ARRIVALS: rng.sample(arrivals, len(arrivals)),
        CUSTOMERS: add_nulls_and_duplicates(customers),
        PRODUCTS: add_nulls_and_duplicates(products),
        COMPETITOR_PRICES: add_nulls_and_duplicates(competitor_prices),
        TEXT_SALES: add_nulls_and_duplicates(text_sales),
        LIST_PRICE_HISTORY: add_nulls_and_duplicates(
            [
                (skewed_key(3, 75), rng.choice(PRICES), random_timestamp())
                for _ in range(400)
            ]
        ),
    }
