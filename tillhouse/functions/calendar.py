"""Date and time expressions.

Source timestamps are local wall-clock times without a time zone. Everything here stays in
``timestamp_ntz``, so neither the session time zone nor daylight saving can shift a sale's time.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names used in the marts, from Sunday (0) to Saturday (6).
WEEKDAY_NAMES = ("Domingo", "Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado")

# Month filter labels: January to December, plus the "all months" option.
MONTH_LABELS = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)
ALL_MONTHS = 0
ALL_MONTHS_LABEL = "Todos os meses"

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"
_LOCAL_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:\z|[ T]{_TIME_PATTERN}(?={_UTC_OFFSET_PATTERN}?\z))"
)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would use the system time zone for datetimes."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_local_time(text: Column) -> Column:
    """Parse an ISO date or timestamp, returning null for invalid input such as 31 February.

    A trailing UTC offset is dropped without shifting the time.
    """
    return F.regexp_extract(F.trim(text), _LOCAL_TIMESTAMP_PATTERN, 0).try_cast(
        "timestamp_ntz"
    )


def event_date(time: Column) -> Column:
    """Extract the date from a timestamp or timestamp string."""
    return time.cast("timestamp_ntz").cast("date")


def weekday_index(time: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(event_date(time)) - 1


def derive_calendar_columns(time: Column) -> dict[str, Column]:
    """Return the calendar columns for silver sales, keyed by column name."""
    day = event_date(time)
    return {
        "sale_date": day,
        "sale_year": F.year(day),
        "sale_month": F.month(day),
        "sale_day": F.dayofmonth(day),
        "weekday": weekday_index(time),
        "sale_hour": F.hour(time.cast("timestamp_ntz")),
    }


def weekday_name(index: Column) -> Column:
    """Return the name for a `weekday_index`, or null outside 0 to 6."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), index)


def month_label(month: Column) -> Column:
    """Return the label for a month filter value, falling back to its number if unknown."""
    return F.coalesce(
        F.get(F.lit([ALL_MONTHS_LABEL, *MONTH_LABELS]), month), month.cast("string")
    )


def hour_start(day: Column, hour: Column) -> Column:
    """Return the start of an hour. ``date_trunc`` would convert through the session time zone."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def hours_between(earlier: Column, later: Column) -> Column:
    """Return the fractional wall-clock hours from `earlier` to `later`."""
    return (later - earlier).cast("decimal(20,6)").cast("double") / 3600
