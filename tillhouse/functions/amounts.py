"""Money arithmetic.

Sums are exact decimals. Means and percentages are doubles computed from those sums in a single
division, so they don't depend on aggregation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def line_revenue(quantity: Column, price: Column) -> Column:
    """Multiply quantity by unit price: negative for returned items, null if either is null."""
    return (quantity * price).cast(MONEY_TYPE)


def safe_divide(part: Column, whole: Column) -> Column:
    """Return `part` / `whole` as a double, or null when `whole` is zero."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def ratio_or_zero(part: Column, whole: Column) -> Column:
    """Return `part` / `whole` as a double, or zero when `whole` is zero."""
    return F.when(whole == 0, 0.0).otherwise(safe_divide(part, whole))


def exact_mean(amount: Column | str) -> Column:
    """Compute the mean of a decimal column without rounding to six places as ``avg`` would."""
    return safe_divide(F.sum(amount), F.count(amount))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning zero rather than null for empty or all-null input."""
    return zero_if_null(F.sum(value))


def percent_gap(price: Column, base: Column) -> Column:
    """Return the percentage by which `price` exceeds `base`; null unless `base` is positive.

    Both operands are scaled to integers before dividing, so equal gaps give equal doubles and tie.
    """
    return F.when(base > 0, safe_divide((price - base) * 10_000, base * 100))


def prorate_amount(amount: Column, part: Column, whole: Column) -> Column:
    """Return `amount` * `part` / `whole` as money, rounding half away from zero.

    `whole` must be a positive count. Plain Spark division would round the quotient to six places
    first, and that double rounding can push a value just below half a cent upward.
    """
    cents = (amount * 100).cast("decimal(38,0)") * part
    numerator = 2 * F.abs(cents) + whole
    rounded = ((numerator - numerator % (2 * whole)) / (200 * whole)).cast(MONEY_TYPE)
    return F.when(cents < 0, -rounded).otherwise(rounded)


def clip_lower(value: Column, floor: int | float = 1) -> Column:
    """Clip a value to a minimum of `floor`. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < floor, floor).otherwise(value)
