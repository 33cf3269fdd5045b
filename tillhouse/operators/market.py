"""Competitor price comparisons, price change statistics and feed quality metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import percent_gap, safe_divide
from tillhouse.functions.calendar import (
    event_date,
    hours_between,
    timestamp_ntz_literal,
)
from tillhouse.operators.frames import all_not_null
from tillhouse.operators.history import (
    LISTING_KEY,
    get_latest_prices,
    observations,
    filter_valid_observations,
)
from tillhouse.operators.marts import (
    deduplicate_products,
    compare_with_competitors,
    price_statistics,
)
from tillhouse.operators.ordered import SplitWindow
from tillhouse.operators.quality import ERROR, PASS, WARN, FreshnessRule
from tillhouse.operators.skew import (
    hot_key_condition,
    lookup_join,
    salt_counts,
    salted_join,
)
from tillhouse.sources.scratch import materialize_if_large


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Return complete rows with a positive price; all other rows are collection failures."""
    return filter_valid_observations(prices).filter(F.col("competitor_price") > 0)


def current_prices(prices: DataFrame) -> DataFrame:
    """Return the latest valid price per product and competitor."""
    return get_latest_prices(filter_valid_prices(prices))


def current_price_position(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare our price with `current_prices`, counting each competitor once per product."""
    our_prices = products.select(
        "product_id", F.col("list_price").alias("our_price")
    ).distinct()
    statistics = price_statistics(current_prices(prices), chosen_from=prices)
    salts = salt_counts(products, ["product_id"])
    return compare_with_competitors(our_prices, statistics, salts=salts).select(
        "product_id",
        "our_price",
        "competitor_count",
        "competitor_avg",
        "competitor_min",
        "competitor_max",
        "gap_vs_avg_pct",
        "price_position",
    )


def current_price_alerts(products: DataFrame, latest_prices: DataFrame) -> DataFrame:
    """Return products priced above all of their competitors' `current_prices`."""
    market_stats = latest_prices.groupBy("product_id").agg(
        F.count("*").alias("competitor_count"),
        F.max("competitor_price").alias("competitor_max"),
        F.max("collected_at").alias("last_collected_at"),
    )
    joined = (
        deduplicate_products(products)
        .select("product_id", "our_price")
        .join(market_stats, "product_id")
    )
    return joined.filter(F.col("our_price") > F.col("competitor_max"))


def competitor_undercutting(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Count current prices below ours and those at the market minimum, per competitor and category."""
    price = F.col("competitor_price")
    # Each window partition has only one row per competitor.
    market_min = F.min(price).over(Window.partitionBy("product_id"))
    return (
        current_prices(prices)
        .withColumn("lowest", market_min)
        .join(
            deduplicate_products(products).filter(F.col("our_price") > 0), "product_id"
        )
        .groupBy("competitor", "category")
        .agg(
            F.count("*").alias("products"),
            F.count_if(price < F.col("our_price")).alias("cheaper_than_us"),
            F.count_if(price == F.col("lowest")).alias("lowest_in_market"),
            F.avg(safe_divide(price * 100, F.col("our_price"))).alias(
                "avg_price_index"
            ),
        )
    )


def price_change_stats(prices: DataFrame) -> DataFrame:
    """Compute the count and average size of price changes per competitor and month."""
    price = F.col("competitor_price")
    previous_price = F.col("price_before")
    valid_prices = filter_valid_prices(prices)
    listing_window = SplitWindow(
        LISTING_KEY, ["collected_at"], hot_key_condition(valid_prices, LISTING_KEY)
    )
    month = F.trunc(event_date(F.col("collected_at")), "month")
    return (
        listing_window.previous(observations(valid_prices), price_before=price)
        .groupBy("competitor", month.alias("month_start"))
        .agg(
            F.count("*").alias("observations"),
            F.count_if(price > previous_price).alias("raises"),
            F.count_if(price < previous_price).alias("cuts"),
            F.avg(
                F.when(
                    price != previous_price, F.abs(percent_gap(price, previous_price))
                )
            ).alias("avg_move_pct"),
        )
    )


def median_prices(prices: DataFrame, min_prices: int) -> DataFrame:
    """Compute the exact median of positive prices for products with at least `min_prices` of them.

    Uses a cumulative count over the distinct prices to avoid buffering them in memory.
    """
    positive_prices = prices.filter(
        all_not_null("product_id") & (F.col("competitor_price") > 0)
    )
    counts = materialize_if_large(
        positive_prices.groupBy("product_id", "competitor_price").count()
    )
    totals = counts.groupBy("product_id").agg(F.sum("count").alias("total"))
    salts = salt_counts(counts, ["product_id"])
    is_hot = None if salts is None else salts > 1
    price_window = SplitWindow(["product_id"], ["competitor_price"], is_hot)
    cumulative_counts = price_window.running_sum(counts, through=F.col("count"))
    return (
        salted_join(cumulative_counts, totals, ["product_id"], "inner", salts)
        .filter(F.col("total") >= min_prices)
        .filter("2 * through >= total AND 2 * (through - count) <= total")
        .groupBy("product_id")
        .agg(F.avg("competitor_price").alias("median_price"))
    )


def price_outliers(
    prices: DataFrame, factor: int = 3, min_prices: int = 5
) -> DataFrame:
    """Return prices more than `factor` times above or below their product's median."""
    price = F.col("competitor_price")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    observed_prices = prices.select(*LISTING_KEY, "competitor_price", "collected_at")
    return (
        lookup_join(
            observed_prices,
            materialize_if_large(median_prices(prices, min_prices)),
            ["product_id"],
            "inner",
        )
        .withColumns({"median_price": median.cast("double"), "direction": direction})
        .filter(all_not_null("direction"))
    )


def feed_freshness(
    products: DataFrame, prices: DataFrame, rule: FreshnessRule, as_of: datetime
) -> DataFrame:
    """Count catalogue products per competitor by price freshness: pass, warn, error or unseen."""
    product_ids = materialize_if_large(
        deduplicate_products(products).select("product_id")
    )
    status = rule.rate(hours_between(F.col("newest_at"), timestamp_ntz_literal(as_of)))
    return (
        filter_valid_observations(prices)
        .filter(all_not_null("competitor_price"))
        .groupBy(*LISTING_KEY)
        .agg(F.max("collected_at").alias("newest_at"))
        .join(product_ids, "product_id", "semi")
        .groupBy("competitor")
        .agg(
            F.max("newest_at").alias("newest_at"),
            *(
                F.count_if(status == s).alias(f"products_{s}")
                for s in (PASS, WARN, ERROR)
            ),
            (product_ids.agg(F.count("*")).scalar() - F.count("*")).alias(
                "products_unseen"
            ),
        )
    )
