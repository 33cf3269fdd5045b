"""Boundary-value tests for column functions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import at
from tillhouse.functions import amounts, calendar, labels, text

# Arguments are written as SQL literals.
CASES = [
    (amounts.line_revenue, ["-2", "19.90"], Decimal("-39.80")),
    (amounts.line_revenue, ["int(NULL)", "19.90"], None),
    (
        amounts.line_revenue,
        ["2000000000", "9999999999999999.99"],
        2 * 10**25 - 2 * 10**7,
    ),
    (amounts.ratio_or_zero, ["5", "2"], 2.5),
    (amounts.ratio_or_zero, ["5", "0"], 0),
    (amounts.zero_if_null, ["int(NULL)"], 0),
    (amounts.percent_gap, ["110.00", "100.00"], 10),
    (amounts.percent_gap, ["110.00", "0.00"], None),
    (amounts.percent_gap, ["110.00", "-1.00"], None),
    (amounts.clip_lower, ["-3"], 1),
    (amounts.clip_lower, ["int(NULL)"], None),
    (calendar.event_date, ["'2024-12-31 23:59:59'"], date(2024, 12, 31)),
    (calendar.weekday_index, ["'2024-01-07 00:00:00'"], 0),
    (calendar.weekday_index, ["'2024-01-06 23:59:59'"], 6),
    (calendar.weekday_name, ["2"], "Terca"),
    (calendar.weekday_name, ["7"], None),
    (calendar.weekday_name, ["-1"], None),
    (calendar.month_label, ["0"], "Todos os meses"),
    (calendar.month_label, ["12"], "Dez"),
    (calendar.month_label, ["13"], "13"),
    (calendar.hour_start, ["DATE'2024-03-10'", "2"], at("2024-03-10 02:00")),
    (
        calendar.hours_between,
        ["TIMESTAMP_NTZ'2024-03-10'", "TIMESTAMP_NTZ'2024-03-10 09:30'"],
        9.5,
    ),
    (
        calendar.parse_local_time,
        ["' 2024-03-10T02:30:00.5-03:00 '"],
        at("2024-03-10 02:30:00.5"),
    ),
    (calendar.parse_local_time, ["'2024-02-29'"], at("2024-02-29")),
    (calendar.parse_local_time, ["'2023-02-29'"], None),
    (calendar.parse_local_time, ["'2024-02-29 24:00:00'"], None),
    (labels.price_tier, ["1000.01"], "PREMIUM"),
    (labels.price_tier, ["1000"], "MEDIO"),
    (labels.price_tier, ["500"], "BASICO"),
    (labels.price_tier, ["NULL"], "BASICO"),
    (labels.customer_segment, ["10000"], "VIP"),
    (labels.customer_segment, ["5000"], "TOP_TIER"),
    (labels.customer_segment, ["4999.99"], "REGULAR"),
    (labels.customer_segment, ["NULL"], "REGULAR"),
    (labels.price_position, ["31", "10", "20", "30"], "MAIS_CARO_QUE_TODOS"),
    (labels.price_position, ["30", "10", "20", "30"], "ACIMA_DA_MEDIA"),
    (labels.price_position, ["20", "10", "20", "30"], "NA_MEDIA"),
    (labels.price_position, ["10", "10", "20", "30"], "ABAIXO_DA_MEDIA"),
    (labels.price_position, ["9", "10", "20", "30"], "MAIS_BARATO_QUE_TODOS"),
    (labels.price_position, ["int(NULL)", "10", "20", "30"], "NA_MEDIA"),
    (text.format_currency, ["1234.5"], "R$ 1.234,50"),
    (text.format_currency, ["-0.5"], "R$ -0,50"),
    (text.format_currency, ["123456789012345678.91"], "R$ 123.456.789.012.345.678,91"),
    (text.format_integer, ["-1234.9"], "-1.234"),
    (text.format_percent, ["1205.26D"], "+1205.3%"),
    (text.format_percent, ["-0.01D"], "-0.0%"),
    (text.format_percent, ["0D"], "0.0%"),
    (text.format_percent, ["double(NULL)"], None),
    (text.composite_key, ["7", "'Alfa'"], "7|Alfa"),
    (text.composite_key, ["7", "NULL"], None),
]


@pytest.mark.parametrize(("function", "arguments", "expected"), CASES)
def test_column_function_returns_expected_value(spark, function, arguments, expected):
    assert (
        spark.sql("VALUES 0").select(function(*map(F.expr, arguments))).first()[0]
        == expected
    )
