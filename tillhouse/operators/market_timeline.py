"""As-of joins between sales and each competitor's latest price at the time of sale.

Sales and prices are unioned and sorted into one timeline per product. Each competitor's feed
becomes a forward-filled column, which avoids joining sales to individual price rows and keeps
the cost linear even for high-volume products.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import (
    MONEY_TYPE,
    percent_gap,
    sum_or_zero,
    zero_if_null,
)
from tillhouse.functions.labels import price_position
from tillhouse.operators.frames import all_not_null
from tillhouse.operators.market import filter_valid_prices
from tillhouse.operators.ordered import SplitWindow, rank_rows
from tillhouse.operators.skew import hot_key_condition, lookup_join
from tillhouse.sources.scratch import materialize, materialize_if_large

FEEDS_PER_PASS = 16

_PRODUCT_KEY = ["product_id"]


def _null_safe_sum(*values: str) -> Column:
    return sum(map(zero_if_null, values))


# Metric name -> (SQL expression for a single price, function that combines it across feeds).
_MARKET_METRICS = {
    "competitor_count": ("1L", _null_safe_sum),
    "market_min": ("competitor_price", F.least),
    "market_max": ("competitor_price", F.greatest),
    "market_total": (f"CAST(competitor_price AS {MONEY_TYPE})", _null_safe_sum),
}


def sales_vs_market_price(
    sales: DataFrame, prices: DataFrame, feeds_per_pass: int = FEEDS_PER_PASS
) -> DataFrame:
    """Return sales with the competitor count and lowest competitor price as of the time of sale."""
    sale_events = sales.select(
        "sale_id", F.col("sold_at").alias("moment"), "product_id", "sale_price"
    )
    return (
        _with_market_metrics(
            sale_events, prices, ["competitor_count", "market_min"], feeds_per_pass
        )
        .withColumnRenamed("moment", "sold_at")
        .withColumn(
            "gap_vs_min_pct", percent_gap(F.col("sale_price"), F.col("market_min"))
        )
    )


def position_periods(
    list_prices: DataFrame, prices: DataFrame, feeds_per_pass: int = FEEDS_PER_PASS
) -> DataFrame:
    """Return each product's contiguous periods in one price position, using point-in-time prices.

    The first period starts once the product has both a list price and a competitor price, and the
    last has a null ``valid_to``. If two prices share a timestamp, the higher one is used.
    """
    our_prices = list_prices.filter(
        all_not_null("product_id", "valid_from") & (F.col("list_price") > 0)
    )
    events = our_prices.withColumnRenamed("valid_from", "moment").unionByName(
        filter_valid_prices(prices).selectExpr("product_id", "collected_at AS moment"),
        allowMissingColumns=True,
    )
    is_hot = hot_key_condition(events, _PRODUCT_KEY)
    asc_window = SplitWindow(_PRODUCT_KEY, ["moment"], is_hot)
    desc_window = SplitWindow(_PRODUCT_KEY, [F.desc("moment")], is_hot)

    deduped_events = events.groupBy("product_id", "moment").agg(
        F.max("list_price").alias("list_price")
    )
    market_snapshots = materialize_if_large(
        _with_market_metrics(
            deduped_events, prices, list(_MARKET_METRICS), feeds_per_pass
        )
    )
    position_inputs = (
        "our_price",
        "market_min",
        "market_total",
        "market_max",
        "competitor_count",
    )
    position = F.col("price_position")
    positions = materialize_if_large(
        asc_window.last_known(market_snapshots, our_price=F.col("list_price"))
        .filter(all_not_null("our_price", "market_min"))
        .withColumn("price_position", price_position(*map(F.col, position_inputs)))
        .select("product_id", "moment", position)
    )
    is_changed = ~position.eqNullSafe(F.col("before"))
    changes = asc_window.previous(positions, before=position).filter(is_changed)
    return desc_window.previous(changes, valid_to=F.col("moment")).select(
        "product_id", F.col("moment").alias("valid_from"), "valid_to", position
    )


def with_period_sales(periods: DataFrame, sales: DataFrame) -> DataFrame:
    """Add total ``units`` and ``revenue`` to each period from `position_periods`.

    Sales are sorted after their period's start row and assigned to it by forward fill, which
    avoids a range join.
    """
    valid_sales = sales.filter(all_not_null("product_id", "sold_at"))
    timeline = (
        materialize_if_large(periods)
        .withColumn("sold_at", F.col("valid_from"))
        .unionByName(
            valid_sales.select("product_id", "sold_at", "quantity", "revenue"), True
        )
    )
    order = ["sold_at", F.asc_nulls_last("valid_from")]
    return (
        SplitWindow(_PRODUCT_KEY, order, hot_key_condition(timeline, _PRODUCT_KEY))
        .last_known(timeline, period=F.col("valid_from"))
        .filter(all_not_null("period"))
        .groupBy("product_id", F.col("period").alias("valid_from"))
        .agg(
            F.max("valid_to").alias("valid_to"),
            F.max("price_position").alias("price_position"),
            sum_or_zero("quantity").alias("units"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


def _with_market_metrics(
    events: DataFrame, prices: DataFrame, metrics: Sequence[str], feeds_per_pass: int
) -> DataFrame:
    """Add the requested `_MARKET_METRICS` for each event's product as of its ``moment``.

    If there are more than `feeds_per_pass` competitors, they are first merged in groups. Each group
    becomes a single feed, so any number of competitors needs only a few passes of bounded width.
    """
    quotes, num_feeds = _index_quotes_by_feed(
        filter_valid_prices(prices), feeds_per_pass
    )
    quotes = quotes.drop(*(_MARKET_METRICS.keys() - metrics))
    while num_feeds > feeds_per_pass:
        quotes = materialize(_merge_feeds(quotes, feeds_per_pass))
        num_feeds = math.ceil(num_feeds / feeds_per_pass)
    return _join_quotes_as_of(events, quotes, _PRODUCT_KEY, width=max(num_feeds, 2))


def _index_quotes_by_feed(
    prices: DataFrame, max_inline_feeds: int
) -> tuple[DataFrame, int]:
    """Return the prices as quotes with a zero-based feed index per competitor, and the feed count."""
    competitors = prices.select("competitor").distinct()
    names = [name for (name,) in competitors.take(max_inline_feeds + 1)]
    if len(names) <= max_inline_feeds:
        position = F.array_position(
            F.lit(names).cast("array<string>"), F.col("competitor")
        )
        indexed = prices.withColumn("position", position)
        num_feeds = len(names)
    else:
        positions = rank_rows(competitors, ["competitor"], "position")
        indexed = lookup_join(prices, positions, ["competitor"], "inner")
        num_feeds = positions.count()
    quotes = indexed.select(
        "product_id",
        (F.col("position") - 1).alias("feed"),
        F.col("collected_at").alias("moment"),
        *(
            F.expr(sql_expr).alias(name)
            for name, (sql_expr, _) in _MARKET_METRICS.items()
        ),
    )
    return quotes, num_feeds


def _merge_feeds(quotes: DataFrame, width: int) -> DataFrame:
    """Merge each group of `width` feeds into one feed with their combined metrics at every update."""
    grouped = quotes.withColumn("merged", F.expr(f"feed div {width}"))
    update_times = grouped.select("product_id", "merged", "moment").distinct()
    merged = _join_quotes_as_of(update_times, grouped, ["product_id", "merged"], width)
    return merged.withColumnRenamed("merged", "feed")


def _join_quotes_as_of(
    events: DataFrame, quotes: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Add the combined latest quotes of the key's `width` feeds at or before each event's ``moment``."""
    timeline = events.unionByName(quotes, allowMissingColumns=True)
    # On equal timestamps, quotes sort before events and by ascending price, so the highest is used.
    order = [F.asc_nulls_first("moment"), F.asc_nulls_last("market_min")]
    combiners = {
        name: combine
        for name, (_, combine) in _MARKET_METRICS.items()
        if name in quotes.columns
    }
    quote = F.struct(*combiners)
    feed_columns = {
        f"feed_{n}": F.when(F.col("feed") % width == n, quote) for n in range(width)
    }
    forward_filled = SplitWindow(
        keys, order, hot_key_condition(timeline, keys)
    ).last_known(timeline, **feed_columns)
    metrics = {
        name: combine(*(f"{f}.{name}" for f in feed_columns))
        for name, combine in combiners.items()
    }
    return (
        forward_filled.filter(F.isnull("feed"))
        .withColumns(metrics)
        .select(*events.columns, *metrics)
    )
