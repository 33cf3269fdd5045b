"""Synthetic shop data small enough to verify by hand, with a boundary row for every threshold."""

from tillhouse.sources.schemas import COMPETITOR_PRICES, CUSTOMERS, PRODUCTS, SALES

CREATED_AT = "2023-01-01 00:00:00"

# Product id -> (category, our price, prices observed at competitors x and y).
_PRODUCT_PRICING = {
    10: ("Sala", 1000.01, [("x", 900), ("y", 1000)]),
    20: ("Sala", 1000, [("x", 800), ("y", 1000)]),
    30: ("Cozinha", 500, [("x", 500), ("y", 700)]),
    40: ("Cozinha", 500.01, [("x", 600)]),
    50: (None, 100, [("x", 90), ("x", 90), ("y", 120)]),
    60: ("Jardim", 50, [("x", 0)]),
    70: ("Jardim", 20, []),
}


def make_sale(
    sale_id, sold_at, customer_id=1, product_id=10, quantity=1, price=10
) -> tuple:
    return sale_id, sold_at, customer_id, product_id, "ecommerce", quantity, price


SAMPLE_SHOP_TABLES = {
    SALES: [
        make_sale(1, "2024-01-07 00:00:00", 1, 10, 10, 1000),
        make_sale(2, "2024-01-07 00:59:59", 2, 20, 5, 1000),
        make_sale(3, "2024-01-07 01:00:00", 3, 30, 5, 500),
        make_sale(4, "2024-01-07 23:00:00", 3, 30, 5, 500),
        make_sale(5, "2024-02-06 10:00:00", 4, 99, 1, 4999.99),
        make_sale(6, "2025-01-04 10:00:00", 9, 70, 1, 20),
    ],
    CUSTOMERS: [
        (customer_id, f"Cliente {customer_id}", state, "Brasil", CREATED_AT)
        for customer_id, state in enumerate(["SP", "RJ", "SP", "MG", "BA"], start=1)
    ],
    PRODUCTS: [
        (product_id, f"Produto {product_id}", category, "Marca", price, CREATED_AT)
        for product_id, (category, price, _) in _PRODUCT_PRICING.items()
    ],
    COMPETITOR_PRICES: [
        (product_id, competitor, price, CREATED_AT)
        for product_id, (_, _, competitor_prices) in _PRODUCT_PRICING.items()
        for competitor, price in competitor_prices
    ],
}
