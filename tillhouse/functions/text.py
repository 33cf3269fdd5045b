"""Number formatting for Brazilian reports, and composite keys. All functions propagate nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_currency(value: Column) -> Column:
    """Format an amount in Brazilian reais, e.g. ``R$ 1.234,50``."""
    return F.concat(F.lit("R$ "), F.translate(F.format_number(value, 2), ",.", ".,"))


def format_integer(value: Column) -> Column:
    """Format the integer part of a number, e.g. ``1.234``."""
    return F.translate(F.format_number(value.cast("long"), 0), ",", ".")


def format_percent(value: Column) -> Column:
    """Format a signed percentage, e.g. ``+5.3%``. Values that round to zero keep their sign."""
    sign = F.when(value > 0, "+").when(value < 0, "-").otherwise("")
    digits = F.translate(F.format_number(F.abs(value.cast("double")), 1), ",", "")
    return F.concat(sign, digits, F.lit("%"))


def composite_key(first: Column, *others: Column) -> Column:
    """Concatenate key parts with ``|``. ``concat_ws`` would skip nulls and cause key collisions."""
    tail = [F.concat(F.lit("|"), part.cast("string")) for part in others]
    return F.concat(first.cast("string"), *tail)
