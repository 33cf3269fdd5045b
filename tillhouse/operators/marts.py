"""Transformations that build the three gold marts from silver tables.

Facts are aggregated before joining to dimensions, which avoids join skew from hot customers or
products and avoids shuffling sales rows with dimension attributes attached.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import (
    MONEY_TYPE,
    exact_mean,
    percent_gap,
    safe_divide,
    sum_or_zero,
    zero_if_null,
)
from tillhouse.functions.calendar import weekday_index, weekday_name
from tillhouse.functions.labels import (
    DEFAULT_THRESHOLDS,
    SegmentThresholds,
    customer_segment,
    price_position,
)
from tillhouse.operators.bitmaps import (
    count_distinct_ids,
    count_distinct_labels,
    find_duplicate_candidates,
)
from tillhouse.operators.frames import all_not_null
from tillhouse.operators.ordered import rank_rows
from tillhouse.operators.skew import (
    select_join_keys,
    lookup_join,
    many_to_many_join,
    salt_counts,
    salted_join,
)
from tillhouse.sources.scratch import is_broadcastable, materialize

# Source ids are not unique, so the marts identify customers and products by these composite keys.
CUSTOMER_IDENTITY = ("customer_id", "customer_name", "state")
PRODUCT_IDENTITY = ("product_id", "product_name", "category", "brand", "our_price")

# Maps each distinct count in the hourly mart to the id column it counts.
HOURLY_ID_COUNTS = {"sale_count": "sale_id", "unique_customers": "customer_id"}

# Sentinel hour for sales without a timestamp, because null join keys never match.
_NULL_HOUR_SENTINEL = -(2**62)

_BENCHMARKS = ("competitor_avg", "competitor_min", "competitor_max", "competitor_count")


def hourly_sales(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, units, sale count, customer count and average ticket by date and hour.

    Sales without a timestamp form one row. The sums and the two distinct counts are computed
    separately, so each reads and shuffles only its own columns and Spark can prune unused counts.
    The counts shuffle by both hour and id, which spreads a peak hour across all tasks.
    """
    sale_date = F.col("sale_date")
    hour_no = F.unix_date(sale_date).cast("long") * 24 + F.col("sale_hour")
    sales = sales.withColumn("hour_no", F.coalesce(hour_no, F.lit(_NULL_HOUR_SENTINEL)))
    hourly_stats = sales.groupBy("hour_no", sale_date, "sale_hour").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("units"),
        exact_mean("revenue").alias("avg_ticket"),
    )
    for name, id_column in HOURLY_ID_COUNTS.items():
        hourly_stats = hourly_stats.join(
            count_distinct_ids(sales, ["hour_no"], id_column, name), "hour_no", "left"
        )
    return hourly_stats.select(
        sale_date,
        F.year(sale_date).alias("sale_year"),
        F.month(sale_date).alias("sale_month"),
        F.dayofmonth(sale_date).alias("sale_day"),
        weekday_name(weekday_index(sale_date)).alias("weekday_name"),
        "sale_hour",
        "revenue",
        "units",
        *(zero_if_null(name).alias(name) for name in HOURLY_ID_COUNTS),
        "avg_ticket",
    )


def join_sales_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join sales to customer name and state, repeating a sale for each matching customer row."""
    return many_to_many_join(
        sales, customers.select(*CUSTOMER_IDENTITY), ["customer_id"], "left"
    )


def customer_revenue(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate revenue, purchase count, average ticket and first/last purchase date by customer.

    Equivalent to aggregating `join_sales_customers`, so a duplicated customer row doubles the
    revenue. Multiplying each id's revenue by its customer row count avoids that join's fan-out.
    """
    sales, purchase_count = _with_purchase_count(sales)
    totals = sales.groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"),
        purchase_count.alias("purchase_count"),
        exact_mean("revenue").alias("avg_ticket"),
        F.min("sale_date").alias("first_purchase"),
        F.max("sale_date").alias("last_purchase"),
    )
    customer_counts = customers.groupBy(*CUSTOMER_IDENTITY).agg(
        F.count("*").alias("copies")
    )
    salts = salt_counts(customers, ["customer_id"])
    return salted_join(
        totals, customer_counts, ["customer_id"], "left", right_salts=salts
    ).select(
        *CUSTOMER_IDENTITY,
        (F.col("revenue") * F.coalesce("copies", F.lit(1)))
        .cast(MONEY_TYPE)
        .alias("revenue"),
        "purchase_count",
        "avg_ticket",
        "first_purchase",
        "last_purchase",
    )


def _with_purchase_count(sales: DataFrame) -> tuple[DataFrame, Column]:
    """Return the rows to group by customer and an aggregate that counts their distinct sale ids.

    ``count_distinct`` shuffles every sale along with all the other aggregates. Duplicate ids are
    rare, so large tables use a row count instead and subtract the duplicates through adjustment
    rows with null amounts and dates.
    """
    ids = sales.select("customer_id", "sale_id")
    if is_broadcastable(ids):
        return sales, F.count_distinct("sale_id")
    duplicates = (
        find_duplicate_candidates(ids, "sale_id")
        .groupBy(*ids.columns)
        .count()
        .filter("count > 1")
    )
    adjustments = duplicates.select(
        "customer_id", (1 - F.col("count")).alias("purchases")
    )
    flagged_sales = sales.withColumn("purchases", all_not_null("sale_id").cast("long"))
    return flagged_sales.unionByName(
        adjustments, allowMissingColumns=True
    ), sum_or_zero("purchases")


def with_segment(
    customers: DataFrame, thresholds: SegmentThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add a ``segment`` column based on each customer's revenue."""
    return customers.withColumn(
        "segment", customer_segment(F.col("revenue"), thresholds)
    )


def revenue_order() -> list[Column]:
    """Return the customer sort order: revenue descending, nulls first, then `CUSTOMER_IDENTITY`."""
    return [F.desc_nulls_first("revenue"), *map(F.asc_nulls_last, CUSTOMER_IDENTITY)]


def rank_by_revenue(customers: DataFrame) -> DataFrame:
    """Add ``revenue_rank``, starting at 1 with no gaps or ties."""
    return rank_rows(customers, revenue_order(), "revenue_rank")


def customer_segments(
    sales: DataFrame,
    customers: DataFrame,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return `customer_revenue` with each customer's value segment and overall rank."""
    segmented = with_segment(customer_revenue(sales, customers), thresholds)
    # Ranking reads its input twice: once to sample the range boundaries and once to shuffle.
    return rank_by_revenue(
        segmented if is_broadcastable(sales) else materialize(segmented)
    )


def product_sales(sales: DataFrame) -> DataFrame:
    """Sum revenue and units per sold product id, including ids missing from the catalogue."""
    return sales.groupBy("product_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")
    )


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Return one row per non-null product id, with its maximum price and minimum category."""
    return (
        products.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            F.max("list_price").alias("our_price"), F.min("category").alias("category")
        )
    )


def join_products_competitors(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join products to their observed competitor prices.

    Spark cannot broadcast the left side of a left join, so this inner joins prices to products
    and unions the result with the unmatched products.
    """
    matched = many_to_many_join(prices, products, ["product_id"], "inner")
    unmatched = lookup_join(
        products, select_join_keys(prices, ["product_id"]), ["product_id"], "anti"
    )
    return unmatched.unionByName(matched, allowMissingColumns=True)


def price_statistics(
    prices: DataFrame, chosen_from: DataFrame | None = None
) -> DataFrame:
    """Compute exact competitor price statistics per product id.

    If `prices` is expensive to compute, pass its source table as `chosen_from` to look up the
    distinct competitors there instead.
    """
    competitor_count = count_distinct_labels(
        prices if chosen_from is None else chosen_from, "competitor"
    )
    return (
        prices.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            F.sum("competitor_price").alias("price_total"),
            F.count("competitor_price").alias("price_count"),
            F.min("competitor_price").alias("competitor_min"),
            F.max("competitor_price").alias("competitor_max"),
            competitor_count.alias("competitor_count"),
        )
    )


def compare_with_competitors(
    our_prices: DataFrame,
    statistics: DataFrame,
    how: str = "inner",
    salts: Column | None = None,
) -> DataFrame:
    """Join `price_statistics` to rows with ``our_price`` and add the price gaps and position."""
    our_price = F.col("our_price")
    min_price = F.col("competitor_min")
    max_price = F.col("competitor_max")
    total = F.col("price_total")
    count = F.col("price_count")
    return salted_join(our_prices, statistics, ["product_id"], how, salts).withColumns(
        {
            "competitor_avg": safe_divide(total, count),
            "competitor_count": zero_if_null("competitor_count"),
            "gap_vs_avg_pct": percent_gap(our_price * count, total),
            "gap_vs_min_pct": percent_gap(our_price, min_price),
            "price_position": price_position(
                our_price, min_price, total, max_price, count
            ),
        }
    )


def _compare_products(
    products: DataFrame, statistics: DataFrame, how: str
) -> DataFrame:
    our_prices = products.withColumnRenamed("list_price", "our_price").select(
        *PRODUCT_IDENTITY
    )
    salts = salt_counts(products, ["product_id"])
    return compare_with_competitors(our_prices.distinct(), statistics, how, salts)


def competitor_benchmarks(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Return all-time competitor price statistics per product, including those with no prices."""
    benchmarks = _compare_products(products, price_statistics(prices), "left")
    return benchmarks.select(*PRODUCT_IDENTITY, *_BENCHMARKS)


def filter_has_competitor_data(benchmarks: DataFrame) -> DataFrame:
    """Keep products with at least one non-null competitor price."""
    return benchmarks.filter(all_not_null("competitor_avg"))


def price_competitiveness(
    products: DataFrame, prices: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return benchmarks, price gaps, position and sales for each product with a competitor price."""
    product_stats = price_statistics(prices).join(
        product_sales(sales), "product_id", "left"
    )
    return filter_has_competitor_data(
        _compare_products(products, product_stats, "inner")
    ).select(
        *PRODUCT_IDENTITY,
        *_BENCHMARKS,
        "gap_vs_avg_pct",
        "gap_vs_min_pct",
        "price_position",
        zero_if_null("revenue").alias("revenue"),
        zero_if_null("units").alias("units"),
    )


def gap_order() -> list[Column]:
    """Return the product sort order: gap to average descending, nulls first, then `PRODUCT_IDENTITY`."""
    return [
        F.desc_nulls_first("gap_vs_avg_pct"),
        *map(F.asc_nulls_last, PRODUCT_IDENTITY),
    ]


def sort_mart(mart: DataFrame, name: str) -> DataFrame:
    """Sort a mart for display. Stored tables do not preserve row order."""
    sort_orders = {
        "hourly_sales": [F.desc_nulls_first("sale_date"), F.asc("sale_hour")],
        "customer_segments": [F.asc("revenue_rank")],
        "price_competitiveness": gap_order(),
    }
    return mart.orderBy(*sort_orders[name])
