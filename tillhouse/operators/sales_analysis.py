"""Analyses of silver sales over time, channels and products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import (
    percent_gap,
    safe_divide,
    sum_or_zero,
    zero_if_null,
)
from tillhouse.functions.labels import price_tier
from tillhouse.operators.frames import all_not_null
from tillhouse.operators.marts import deduplicate_products, product_sales
from tillhouse.operators.ordered import SplitWindow
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize_if_large

CUBE_DIMENSIONS = ("channel", "category", "price_tier")
GRAND_TOTAL = "total"


def hourly_anomalies(sales: DataFrame, threshold: float = 5) -> DataFrame:
    """Return hours whose sale count is over `threshold` MADs from their weekday and hour's median.

    The median and the MAD (median absolute deviation, floored at 1) are robust to outliers. Hours
    without sales are zero-filled to detect outages. Each window partition has one row per week.
    """
    counts = (
        sales.filter(all_not_null("sold_at")).groupBy("sale_date", "sale_hour").count()
    )
    counts_by_hour = F.map_from_entries(F.collect_list(F.struct("sale_hour", "count")))
    hourly = (
        counts.groupBy("sale_date")
        .agg(counts_by_hour.alias("by_hour"))
        .withColumn("sale_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("sale_rows", zero_if_null(F.try_element_at("by_hour", "sale_hour")))
        .drop("by_hour")
    )
    window = Window.partitionBy(F.dayofweek("sale_date"), "sale_hour")
    deviation = F.col("sale_rows") - F.col("usual_rows")
    return (
        hourly.withColumn("usual_rows", F.median("sale_rows").over(window))
        .withColumn(
            "spread", F.greatest(F.median(F.abs(deviation)).over(window), F.lit(1.0))
        )
        .filter(F.abs(deviation) > threshold * F.col("spread"))
        .withColumn("direction", F.when(deviation > 0, "high").otherwise("low"))
    )


def calendar_periods(day: Column) -> Column:
    """Explode a date into ``grain`` and ``period_start`` rows for its day, month and year."""
    starts = {"day": day, "month": F.trunc(day, "month"), "year": F.trunc(day, "year")}
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return F.inline(F.array(*periods))


def unique_customers_rollup(sales: DataFrame) -> DataFrame:
    """Count exact distinct customers per day, month and year, plus two hourly-based metrics.

    Each customer is counted in the hour of their first purchase in a period. One ordered window
    pass, partitioned by customer and year, covers all three grains.
    """
    day = F.col("sale_date")
    customer_hours = (
        sales.filter(all_not_null("sold_at"))
        .select("customer_id", day, "sale_hour")
        .distinct()
    )
    window = Window.partitionBy("customer_id", F.year(day)).orderBy(day, "sale_hour")
    previous_day = F.col("day_before")
    has_customer = all_not_null("customer_id")
    first_flags = {
        "day": ~day.eqNullSafe(previous_day),
        "month": ~F.month(day).eqNullSafe(F.month(previous_day)),
        "year": previous_day.isNull(),
    }
    hourly = (
        customer_hours.withColumn("day_before", F.lag(day).over(window))
        .groupBy(day, "sale_hour")
        .agg(
            F.count("customer_id").alias("buyers"),
            *(
                F.count_if(has_customer & flag).alias(grain)
                for grain, flag in first_flags.items()
            ),
        )
    )
    first_seen = F.create_map(
        *(c for grain in first_flags for c in (F.lit(grain), F.sum(grain)))
    )
    daily = hourly.groupBy(day).agg(
        first_seen.alias("first_seen"),
        F.max("buyers").alias("peak"),
        F.sum("buyers").alias("all"),
    )
    return (
        daily.select("*", calendar_periods(day))
        .groupBy("grain", "period_start")
        .agg(
            F.sum(F.col("first_seen")[F.col("grain")]).alias("unique_customers"),
            F.sum("peak").alias("peak_hour_customers"),
            F.sum("all").alias("customer_hours"),
        )
    )


def sales_cube(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Cube row counts, revenue, units and exact distinct customers over `CUBE_DIMENSIONS`.

    A cube with a distinct count would shuffle every customer eight times. Counting each customer
    only in their first cell of every subtotal makes the counts additive, so the cube runs on one
    pre-aggregated row per cell.
    """
    product_dim = deduplicate_products(products).select(
        "product_id", "category", price_tier(F.col("our_price")).alias("price_tier")
    )
    facts = sales.selectExpr(
        "product_id",
        "customer_id",
        "channel",
        "1 AS sale_rows",
        "revenue",
        "quantity AS units",
    )
    totals = [F.sum(name).alias(name) for name in ("sale_rows", "revenue", "units")]
    first_flags = _buyer_first_cell_flags()
    cells = (
        lookup_join(facts, materialize_if_large(product_dim), ["product_id"])
        .groupBy(*CUBE_DIMENSIONS, "customer_id")
        .agg(*totals)
        .withColumns({f"first {subset}": flag for subset, flag in first_flags.items()})
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            *totals,
            *(F.count_if(f"first {s}").alias(f"buyers {s}") for s in first_flags),
        )
    )
    label = F.concat_ws(
        "+", *(F.when(F.grouping(name) == 0, name) for name in CUBE_DIMENSIONS)
    )
    grouped_by = F.when(label == "", GRAND_TOTAL).otherwise(label)
    customer_counts = F.create_map(
        *(c for s in first_flags for c in (F.lit(s), F.sum(f"buyers {s}")))
    )
    cube = cells.cube(*CUBE_DIMENSIONS).agg(
        grouped_by.alias("grouped_by"),
        *totals,
        customer_counts[grouped_by].alias("unique_customers"),
    )
    return cube.select("grouped_by", *cube.drop("grouped_by").columns)


def _buyer_first_cell_flags() -> dict[str, Column]:
    """Return a flag per grouping set that marks each customer's first cell in a group.

    Every subset of three dimensions is a prefix of one of their rotations, so three sorts suffice.
    """
    first_flags = {}
    for rotation in range(len(CUBE_DIMENSIONS)):
        sort_columns = CUBE_DIMENSIONS[rotation:] + CUBE_DIMENSIONS[:rotation]
        customer_window = Window.partitionBy("customer_id").orderBy(*sort_columns)
        for subset in (sort_columns[:size] for size in range(len(sort_columns) + 1)):
            label = "+".join(sorted(subset, key=CUBE_DIMENSIONS.index)) or GRAND_TOTAL
            group_key = F.struct("customer_id", *subset)
            is_new_group = ~group_key.eqNullSafe(F.lag(group_key).over(customer_window))
            first_flags.setdefault(label, all_not_null("customer_id") & is_new_group)
    return first_flags


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date revenue and weekly change per channel."""
    daily = (
        sales.filter(all_not_null("sold_at"))
        .groupBy("channel", "sale_date")
        .agg(sum_or_zero("revenue").alias("revenue"))
    )
    channel_window = Window.partitionBy("channel").orderBy(F.unix_date("sale_date"))
    current_week = F.sum("revenue").over(channel_window.rangeBetween(-6, 0))
    previous_week = F.sum("revenue").over(channel_window.rangeBetween(-13, -7))
    month_window = channel_window.partitionBy("channel", F.trunc("sale_date", "month"))
    return daily.withColumns(
        {
            "revenue_7d": current_week,
            "week_change_pct": percent_gap(current_week, previous_week),
        }
    ).withColumn("month_to_date", F.sum("revenue").over(month_window))


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    revenue = F.col("revenue")
    product_revenue = materialize_if_large(
        product_sales(sales)
        .filter(all_not_null("product_id") & (revenue > 0))
        .drop("units")
    )
    revenue_window = SplitWindow.over_all([F.desc("revenue"), "product_id"])
    ranked = revenue_window.running_sum(
        product_revenue, revenue_rank=F.lit(1), through=revenue
    )
    total = F.col("total")
    preceding_revenue = F.col("through") - revenue
    abc_class = (
        F.when(preceding_revenue * 100 < total * a_percent, "A")
        .when(preceding_revenue * 100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumn(
        "total", product_revenue.agg(F.sum("revenue")).scalar()
    ).select(
        "product_id",
        "revenue",
        "revenue_rank",
        safe_divide(F.col("through"), total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
