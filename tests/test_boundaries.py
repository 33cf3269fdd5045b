"""Boundary-value tests for the analysis jobs, using small tables with hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.corner_shop import CREATED_AT, make_sale
from tests.support import assert_same_rows, at, write_lake
from tillhouse.plans import customers, market, predictions, price_history, sales
from tillhouse.sources.schemas import (
    COMPETITOR_PRICES,
    LIST_PRICE_HISTORY,
    PRODUCTS,
    SALES,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in range(1, 5))


def make_product(product_id, list_price, category="Sala") -> tuple:
    return product_id, "Produto", category, "Marca", list_price, CREATED_AT


def sold(sold_at, product_id=1, quantity=1, price=10, customer_id=1) -> tuple:
    return make_sale(0, sold_at, customer_id, product_id, quantity, price)


def midnight(day: int):
    """Return the start of the given day in January 2025. Day 0 is 2024-12-31."""
    return at("2024-12-31") + timedelta(day)


# Sale counts for hours 9 and 10 on three Mondays. Baselines are 6 and 2; spreads are floored at 1.
MONDAY_SALE_COUNTS = {"2025-01-06": (6, 2), "2025-01-13": (6, 2), "2025-01-20": (0, 7)}

CLOSING_PRICES = [
    (1, "x", 9, "2024-12-30 08:00"),
    (1, "x", 10, "2024-12-30 23:59:59.999999"),
    (1, "x", 11, "2024-12-31 00:00"),
    (1, "x", 12, "2024-12-31 00:00"),
    (1, "x", None, "2025-01-01 00:00"),
    (1, "x", None, "2025-01-03 00:00"),
    (2, "x", 5, "2025-01-01 00:00"),
]

CASES = {
    sales.hourly_sales_anomalies: (
        {
            SALES: [
                sold(f"{day} {hour:02}:59")
                for day, counts in MONDAY_SALE_COUNTS.items()
                for hour, count in enumerate(counts, start=9)
                for _ in range(count)
            ]
        },
        [(date(2025, 1, 20), 9, 0, 6.0, 1.0, "low")],
    ),
    sales.revenue_trend: (
        {
            SALES: [
                sold("2025-01-19"),
                sold("2025-01-25", price=20),
                sold("2025-02-01", price=45),
            ]
        },
        [
            ("ecommerce", date(2025, 1, 19), 10, 10, None, 10),
            ("ecommerce", date(2025, 1, 25), 20, 30, None, 30),
            ("ecommerce", FEBRUARY, 45, 45, 50.0, 45),
        ],
    ),
    sales.product_abc_classes: (
        {
            SALES: [
                sold(CREATED_AT, n, price=p)
                for n, p in enumerate([80, 15, 2.5, 2.5, 0], start=1)
            ]
        },
        [
            (1, 80, 1, 0.8, "A"),
            (2, 15, 2, 0.95, "B"),
            (3, 2.5, 3, 0.975, "C"),
            (4, 2.5, 4, 1.0, "C"),
        ],
    ),
    customers.segment_migration: (
        {
            SALES: [
                sold("2025-01-31 23:59:59", price=4999),
                sold(FEBRUARY, price=1),
                sold(MARCH, price=5000),
                sold(APRIL, quantity=-1, price=1),
            ]
        },
        [
            (JANUARY, "NEW", "REGULAR", 1, 4999),
            (FEBRUARY, "REGULAR", "TOP_TIER", 1, 1),
            (MARCH, "TOP_TIER", "VIP", 1, 5000),
            (APRIL, "VIP", "TOP_TIER", 1, -1),
        ],
    ),
    predictions.price_elasticity: (
        {
            PRODUCTS: [
                make_product(1, 10),
                make_product(2, 10),
                make_product(3, 10, "Jardim"),
            ],
            SALES: [
                sold(CREATED_AT, *item)
                for item in [
                    (1, 8, 10),
                    (1, 2, 20),
                    (1, -1, 5),
                    (2, 99, 7),
                    (3, 1, 5),
                    (3, 2, 5),
                ]
            ],
        },
        [("Sala", 3, 2, -2.0), ("Jardim", 2, 1, None)],
    ),
    market.competitor_undercutting: (
        {
            PRODUCTS: [make_product(1, 100), make_product(2, 100), make_product(3, 0)],
            COMPETITOR_PRICES: [
                (1, "x", 1, JANUARY),
                (1, "x", 100, FEBRUARY),
                (1, "y", 100, JANUARY),
                (1, "y", 0, FEBRUARY),
                (2, "x", 99, JANUARY),
                (2, "y", 120, JANUARY),
                (3, "x", 5, JANUARY),
            ],
        },
        [("x", "Sala", 2, 1, 2, 99.5), ("y", "Sala", 2, 0, 1, 110.0)],
    ),
    market.competitor_feed_freshness: (
        {
            PRODUCTS: [
                make_product(product_id, 10) for product_id in (1, 2, 3, 4, 5, 5)
            ],
            COMPETITOR_PRICES: [
                (1, "x", 1, "2025-06-30 20:00:00"),
                (2, "x", 1, "2025-06-30 19:59:59"),
                (3, "x", 1, "2025-06-29 08:00:00"),
                (4, "x", 1, "2025-06-29 07:59:59"),
                (5, "x", None, "2025-07-01"),
                (6, "x", 1, "2025-07-01"),
            ],
        },
        [("x", at("2025-06-30 20:00"), 1, 2, 1, 1)],
    ),
    price_history.price_history_backfill: (
        {COMPETITOR_PRICES: CLOSING_PRICES},
        [
            (1, "x", 1, 10, at("2024-12-30 23:59:59.999999"), midnight(0), midnight(1)),
            (1, "x", 2, 12, midnight(0), midnight(1), midnight(2)),
            (1, "x", 3, None, midnight(1), midnight(2), None),
            (2, "x", 1, 5, midnight(1), midnight(2), None),
        ],
    ),
    price_history.competitor_prices_as_of: (
        {COMPETITOR_PRICES: CLOSING_PRICES},
        [(1, "x", 2, 12, midnight(0), midnight(1), midnight(2))],
    ),
    market.catalogue_coverage: (
        {
            PRODUCTS: [
                make_product(1, 10),
                make_product(1, 20),
                make_product(2, 10),
                make_product(3, 10, None),
            ],
            COMPETITOR_PRICES: [(1, "x", 0, CREATED_AT), (2, "x", None, CREATED_AT)],
            SALES: [
                sold(CREATED_AT, 1, price=None),
                sold(CREATED_AT, 2, price=7),
                sold(CREATED_AT, 9),
            ],
        },
        [("Sala", 2, 0, 1, 7, 7), (None, 1, 1, 1, 0, 0)],
    ),
    market.repricing_suggestions: (
        {
            PRODUCTS: [make_product(1, 100), make_product(2, 100)],
            COMPETITOR_PRICES: [
                (1, "x", 80, JANUARY),
                (1, "y", 90, JANUARY),
                (1, "y", 150, "2025-07-01"),
                (2, "x", 100, JANUARY),
            ],
            SALES: [
                sold("2025-06-02 23:59"),
                sold("2025-06-03", quantity=3),
                sold("2025-07-01"),
            ],
        },
        [(1, 100, 90, -10.0, 3, 30)],
    ),
    sales.discounts_and_returns: (
        {
            PRODUCTS: [make_product(1, 10), make_product(2, 0)],
            SALES: [
                sold(JANUARY, quantity=4, price=9),
                sold(JANUARY, quantity=-1),
                sold(MARCH, quantity=-2),
                sold(APRIL, product_id=2),
            ],
        },
        [
            (JANUARY, "Sala", 4, 36, -10.0, 1, 25.0),
            (MARCH, "Sala", 0, 0, None, 2, None),
        ],
    ),
    sales.checkout_summary: (
        {
            SALES: [
                *[sold(JANUARY)] * 2,
                sold("2025-01-01 00:01"),
                sold(JANUARY, customer_id=None),
            ]
        },
        [(JANUARY, "ecommerce", 2, 1, 1.5, 15.0)],
    ),
    market.price_position_history: (
        {
            LIST_PRICE_HISTORY: [
                (1, 10, midnight(1)),
                (1, 1, midnight(4)),
                (1, 8, midnight(4)),
            ],
            COMPETITOR_PRICES: [(1, "x", 8, midnight(2)), (1, "y", 12, midnight(3))],
            SALES: [
                sold(midnight(1)),
                sold(midnight(3), quantity=2),
                sold(APRIL, quantity=-1),
            ],
        },
        [
            (1, midnight(2), midnight(3), "MAIS_CARO_QUE_TODOS", 0, 0),
            (1, midnight(3), midnight(4), "NA_MEDIA", 2, 20),
            (1, midnight(4), None, "ABAIXO_DA_MEDIA", -1, -10),
        ],
    ),
    # Product 1 sells one unit fewer at a prior average price of 1.125, which rounds away from zero.
    sales.revenue_bridge: (
        {
            SALES: [
                *(sold(JANUARY, price=price) for price in (1, 1.25)),
                *(sold(FEBRUARY, *item) for item in [(1, 1, 2), (2, 1, 5), (2, -1, 4)]),
            ]
        },
        [(FEBRUARY, None, 2.25, 3, Decimal("-1.13"), Decimal("0.88"), 5, -4)],
    ),
}


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(spark, tmp_path, side_by_side, job):
    @side_by_side
    def compare(job):
        tables, expected = CASES[job]
        assert_same_rows(
            job(spark, write_lake(tmp_path / job.__name__, tables)), expected
        )
