"""Revenue and demand forecasts from a cutoff date, with actuals and a naive baseline."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import safe_divide, sum_or_zero, zero_if_null
from tillhouse.functions.calendar import timestamp_ntz_literal
from tillhouse.operators.frames import all_not_null, create_local_df
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize

HORIZON_DAYS = 28

_YEAR_DAYS = 364
_LEVEL_WINDOW_DAYS = 42
_HALF_LIFE_DAYS = 90
_MIN_SHELF_DAYS = 14


def _days_before_cutoff(cutoff: date) -> Column:
    """Return days before the cutoff: 1 on the last day of history, 0 or less within the horizon."""
    return F.datediff(F.lit(cutoff), "sale_date")


def _before(end_date: date) -> Column:
    return F.col("sold_at") < timestamp_ntz_literal(end_date)


def revenue_forecast(
    sales: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily revenue as recent level times weekday factor times last year's drift.

    All three use medians, which makes them robust to outliers such as campaigns and outages. The
    seasonal naive baseline repeats the last week before the cutoff.
    """
    daily_revenue = materialize(
        sales.filter(_before(cutoff + timedelta(horizon)))
        .groupBy("sale_date")
        .agg(sum_or_zero("revenue").alias("revenue"))
    )
    age_days = _days_before_cutoff(cutoff)
    revenue = F.col("revenue")
    weekday = F.dayofweek("sale_date")
    weekday_window = Window.partitionBy(weekday)
    weekly_mean = F.avg(revenue).over(Window.partitionBy(F.ceil(age_days / 7)))
    history = (
        daily_revenue.filter(age_days > 0)
        .withColumn(
            "relative", F.when(weekly_mean > 0, safe_divide(revenue, weekly_mean))
        )
        .withColumn("factor", F.median("relative").over(weekday_window))
    )

    def estimate_level(min_age_days: int) -> Column:
        in_window = age_days.between(
            min_age_days, min_age_days + _LEVEL_WINDOW_DAYS - 1
        )
        return F.median(F.when(in_window, safe_divide(revenue, F.col("factor"))))

    # Use a window of the same length, centred on the forecast horizon one year earlier.
    prior_year_level = estimate_level(
        _YEAR_DAYS - (horizon + _LEVEL_WINDOW_DAYS) // 2 + 1
    )
    drift = F.coalesce(
        safe_divide(prior_year_level, estimate_level(_YEAR_DAYS + 1)), F.lit(1.0)
    )
    expected_level = history.agg(estimate_level(1) * drift).scalar()
    weekday_stats = history.groupBy(weekday.alias("weekday")).agg(
        F.max("factor").alias("factor"),
        F.sum(F.when(age_days <= 7, revenue)).alias("last_week"),
    )
    forecast_dates = [(cutoff + timedelta(offset),) for offset in range(horizon)]
    return (
        create_local_df(sales.sparkSession, forecast_dates, "sale_date date")
        .withColumn("weekday", weekday)
        .join(daily_revenue, "sale_date", "left")
        .join(weekday_stats, "weekday", "left")
        .select(
            "sale_date",
            zero_if_null(revenue).alias("actual_revenue"),
            zero_if_null("last_week").alias("baseline_revenue"),
            F.greatest(expected_level * F.col("factor"), F.lit(0.0)).alias(
                "forecast_revenue"
            ),
        )
    )


def product_demand_forecast(
    sales: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast units per product as its share of total units times the shop's recent volume.

    The share is exponentially weighted over the days since the product's first sale, favouring
    recent days. Shares are stable across seasons and campaigns, so a long history can be used.
    The baseline repeats the period before the cutoff.
    """
    age_days = _days_before_cutoff(cutoff)
    quantity = F.col("quantity")
    valid_sales = sales.filter(
        all_not_null("product_id")
        & (quantity > 0)
        & _before(cutoff + timedelta(horizon))
    )
    decay_weight = F.pow(0.5, age_days / _HALF_LIFE_DAYS)

    # One row per day of history.
    daily_units = materialize(
        valid_sales.filter(_before(cutoff))
        .groupBy("sale_date")
        .agg(F.sum(quantity).alias("units"))
    )
    shelf_days = F.greatest(age_days, F.lit(_MIN_SHELF_DAYS))
    cumulative_units = daily_units.select(
        F.col("sale_date").alias("first_sale"),
        F.sum(F.col("units") * decay_weight)
        .over(Window.orderBy(shelf_days))
        .alias("shop_units"),
    )
    recent_volume = (
        daily_units.filter(age_days <= horizon).agg(sum_or_zero("units")).scalar()
    )

    product_stats = valid_sales.groupBy("product_id").agg(
        F.min("sale_date").alias("first_sale"),
        sum_or_zero(F.when(age_days <= 0, quantity)).alias("actual_units"),
        sum_or_zero(F.when(age_days.between(1, horizon), quantity)).alias(
            "baseline_units"
        ),
        F.sum(F.when(age_days > 0, quantity * decay_weight)).alias("own_units"),
    )
    expected_units = (
        zero_if_null(safe_divide(F.col("own_units"), F.col("shop_units")))
        * recent_volume
    )
    # The median minimizes absolute error, and for sparse counts it is slightly below the mean.
    median_units = F.greatest(expected_units - 0.5, F.lit(0.0))
    return lookup_join(product_stats, cumulative_units, ["first_sale"], "inner").select(
        "product_id",
        "actual_units",
        "baseline_units",
        F.round(median_units, 3).alias("forecast_units"),
    )
