"""Business classification rules and their labels."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales channels.
CHANNELS = ("ecommerce", "loja_fisica")

# Price tiers, and the exclusive list price thresholds for the upper two.
PREMIUM, MIDDLE, BASIC = PRICE_TIERS = ("PREMIUM", "MEDIO", "BASICO")
PREMIUM_PRICE_THRESHOLD = 1000
MID_PRICE_THRESHOLD = 500

# Customer segments, most valuable first.
VIP, TOP_TIER, REGULAR = SEGMENTS = ("VIP", "TOP_TIER", "REGULAR")

# Positions of our price relative to competitor prices.
MORE_EXPENSIVE_THAN_ALL = "MAIS_CARO_QUE_TODOS"
CHEAPER_THAN_ALL = "MAIS_BARATO_QUE_TODOS"
ABOVE_AVERAGE = "ACIMA_DA_MEDIA"
BELOW_AVERAGE = "ABAIXO_DA_MEDIA"
AT_AVERAGE = "NA_MEDIA"
PRICE_POSITIONS = (
    MORE_EXPENSIVE_THAN_ALL,
    CHEAPER_THAN_ALL,
    ABOVE_AVERAGE,
    BELOW_AVERAGE,
    AT_AVERAGE,
)


@dataclass(frozen=True)
class SegmentThresholds:
    """Minimum customer revenue for the VIP and top-tier segments."""

    vip: int | Decimal = 10_000
    top_tier: int | Decimal = 5_000


DEFAULT_THRESHOLDS = SegmentThresholds()


def price_tier(price: Column) -> Column:
    """Assign a tier to a list price. Thresholds are exclusive, and null maps to `BASIC`."""
    return (
        F.when(price > PREMIUM_PRICE_THRESHOLD, PREMIUM)
        .when(price > MID_PRICE_THRESHOLD, MIDDLE)
        .otherwise(BASIC)
    )


def customer_segment(
    revenue: Column, thresholds: SegmentThresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Segment a customer by revenue. Thresholds are inclusive, and null maps to `REGULAR`."""
    return (
        F.when(revenue >= F.lit(thresholds.vip), VIP)
        .when(revenue >= F.lit(thresholds.top_tier), TOP_TIER)
        .otherwise(REGULAR)
    )


def price_position(
    price: Column, low: Column, total: Column, high: Column, count: Column | int = 1
) -> Column:
    """Classify `price` relative to `count` competitor prices that sum to `total`.

    The mean is compared by cross-multiplying, so rounding can never change a label. To compare
    with a precomputed mean, pass it as `total` and omit `count`.
    """
    return (
        F.when(price > high, MORE_EXPENSIVE_THAN_ALL)
        .when(price < low, CHEAPER_THAN_ALL)
        .when(price * count > total, ABOVE_AVERAGE)
        .when(price * count < total, BELOW_AVERAGE)
        .otherwise(AT_AVERAGE)
    )
