"""Row-level sales validation and revenue reconciliation against the marts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import MONEY_TYPE, sum_or_zero, zero_if_null
from tillhouse.functions.labels import CHANNELS
from tillhouse.operators.frames import with_label_columns, all_not_null, union_all
from tillhouse.operators.quality import FAIL, PASS, WARN, check_unique, find_orphan_ids
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.schemas import SALES
from tillhouse.sources.scratch import materialize_if_large

DELIVERY_COUNTS = (
    "sale_rows",
    "rows_with_null",
    "bad_channel",
    "unknown_customer",
    "unknown_product",
)


def validate_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a validation ``status`` and comma-separated failure ``reasons`` to each raw sale.

    An unknown product is only a warning, because the catalogue lags behind point-of-sale data.
    """
    orphan_ids = _find_orphan_ids(sales, customers, products)
    flagged = _with_failure_flags(
        sales, **orphan_ids, is_repeated=check_unique(sales, "sale_id")
    )
    failures = {
        "not_null": ~all_not_null(*SALES.columns),
        "unique": F.col("is_repeated"),
        "accepted_values": _has_bad_channel(),
        "unknown_customer": F.col("unknown_customer"),
        "unknown_product": F.col("unknown_product"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in failures.items())
    )
    status = (
        F.when(reasons == "", PASS)
        .when(reasons == "unknown_product", WARN)
        .otherwise(FAIL)
    )
    return flagged.select(
        *sales.columns, status.alias("status"), reasons.alias("reasons")
    )


def count_delivery_failures(
    arrivals: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the `DELIVERY_COUNTS` and the latest sale timestamp per ``load_no``."""
    return (
        _with_failure_flags(arrivals, **_find_orphan_ids(arrivals, customers, products))
        .groupBy("load_no")
        .agg(
            F.count("*").alias("sale_rows"),
            F.count_if(~all_not_null(*arrivals.columns)).alias("rows_with_null"),
            F.count_if(_has_bad_channel()).alias("bad_channel"),
            F.count("unknown_customer").alias("unknown_customer"),
            F.count("unknown_product").alias("unknown_product"),
            F.max("sold_at").alias("newest_at"),
        )
    )


def validate_deliveries(failure_counts: DataFrame) -> DataFrame:
    """Aggregate partial `count_delivery_failures` results and assign each delivery a status."""
    totals = failure_counts.groupBy("load_no").agg(
        *(F.sum(name).alias(name) for name in DELIVERY_COUNTS),
        F.max("newest_at").alias("newest_at"),
    )
    status = (
        F.when(
            F.greatest("rows_with_null", "bad_channel", "unknown_customer") > 0, FAIL
        )
        .when(F.col("unknown_product") > 0, WARN)
        .otherwise(PASS)
    )
    return totals.withColumn("status", status)


def _has_bad_channel() -> Column:
    return ~F.col("channel").isin(*CHANNELS)


def _find_orphan_ids(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    return {
        "unknown_customer": find_orphan_ids(sales, "customer_id", customers),
        "unknown_product": find_orphan_ids(sales, "product_id", products),
    }


def _with_failure_flags(sales: DataFrame, **failing_ids: DataFrame) -> DataFrame:
    """Add a flag column named after each `failing_ids` entry: true for matching sales, else null.

    Failing ids are far fewer than passing ones, so they can usually be broadcast.
    """
    flagged = sales
    for flag_name, ids in failing_ids.items():
        join_key = ids.columns[0]
        flags = materialize_if_large(ids.select(join_key)).withColumn(
            flag_name, F.lit(True)
        )
        flagged = lookup_join(flagged, flags, [join_key], skewed_like=sales)
    return flagged


def reconcile_revenue(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    marts: Mapping[str, DataFrame],
) -> DataFrame:
    """Reconcile silver sales revenue with the revenue in each mart.

    A mart's joins drop unmatched sales and fan out sales with multiple matches. Both amounts are
    computed from the silver tables alone, so a non-zero ``unexplained`` indicates a stale or
    incorrect mart.
    """
    customer_counts = customers.groupBy("customer_id").count()
    priced_ids = (
        prices.filter(all_not_null("competitor_price")).select("product_id").distinct()
    )
    product_counts = (
        products.select("product_id", "product_name", "category", "brand", "list_price")
        .distinct()
        .groupBy("product_id")
        .count()
        .join(priced_ids, "product_id", "semi")
    )

    def compute_fanout(join_key: str, counts: DataFrame, default: int) -> DataFrame:
        revenue = sales.groupBy(join_key).agg(F.sum("revenue").alias("revenue"))
        fanout = F.coalesce("count", F.lit(default)).alias("times")
        return revenue.join(counts, join_key, "left").select("revenue", fanout)

    fanout_by_mart = {
        "hourly_sales": sales.select("revenue", F.lit(1).alias("times")),
        "customer_segments": compute_fanout("customer_id", customer_counts, default=1),
        "price_competitiveness": compute_fanout(
            "product_id", product_counts, default=0
        ),
    }
    revenue, fanout = F.col("revenue"), F.col("times")
    totals = union_all(
        with_label_columns(
            fanout_by_mart[name].agg(
                sum_or_zero(revenue).alias("silver_revenue"),
                zero_if_null(mart.agg(F.sum("revenue")).scalar()).alias("mart_revenue"),
                sum_or_zero(F.when(fanout == 0, revenue)).alias("dropped_revenue"),
                sum_or_zero(F.when(fanout > 1, revenue * (fanout - 1))).alias(
                    "multiplied_revenue"
                ),
            ),
            mart=name,
        )
        for name, mart in marts.items()
    )
    unexplained = F.expr(
        "mart_revenue - silver_revenue + dropped_revenue - multiplied_revenue"
    )
    return totals.withColumn("unexplained", unexplained.cast(MONEY_TYPE))
