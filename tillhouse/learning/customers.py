"""Customer churn prediction and RFM clustering."""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import timestamp_ntz_literal
from tillhouse.operators.frames import all_not_null
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

QUARTER_DAYS = 91


def churn_risk(
    sales: DataFrame, cutoff: date, horizon: int = QUARTER_DAYS
) -> DataFrame:
    """Predict each customer's probability of no purchase in the `horizon` days from `cutoff`.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels are all
    known at the cutoff. ``churned`` is the observed outcome, included for model evaluation.
    """
    training_cutoff = cutoff - timedelta(horizon)
    features_df = materialize(
        _build_churn_features(sales, [training_cutoff, cutoff], horizon)
    )
    risk = _fit_churn_model(features_df.filter(F.col("as_of") == training_cutoff))
    scoring_df = features_df.filter(F.col("as_of") == cutoff)
    return scoring_df.select(
        "customer_id", "days_silent", "churned", risk.alias("churn_risk")
    )


def _build_churn_features(
    sales: DataFrame, as_of_dates: list[date], horizon: int
) -> DataFrame:
    """Build features from prior purchases, plus the churn label, per customer and as-of date."""
    horizon_end = timestamp_ntz_literal(max(as_of_dates) + timedelta(horizon))
    purchases = sales.filter(
        all_not_null("customer_id") & (F.col("sold_at") < horizon_end)
    )
    age_days = F.datediff("as_of", "sale_date")
    return (
        purchases.select("customer_id", "sale_date")
        .distinct()
        .withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(F.when(age_days > 0, age_days)).alias("days_silent"),
            F.max(age_days).alias("days_known"),
            F.count_if(age_days > 0).alias("visits"),
            F.count_if(age_days.between(1, horizon)).alias("recent_visits"),
            (F.count_if(age_days.between(1 - horizon, 0)) == 0).alias("churned"),
        )
        .filter(F.col("visits") > 0)
    )


def _fit_churn_model(labeled_df: DataFrame) -> Column:
    """Fit the model and return a probability expression over `_build_churn_features` columns."""
    recency = F.col("days_silent")
    tenure = F.col("days_known")
    visits = F.col("visits")
    total_count, churned_count = labeled_df.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if churned_count in (0, total_count):
        # Training needs both classes, which a new shop may lack. Fall back to a recency
        # heuristic in which one quarter of inactivity gives a probability of 0.5.
        log.warning(
            "%d of %d earlier buyers churned; risk follows silence alone",
            churned_count,
            total_count,
        )
        return recency / (recency + QUARTER_DAYS)

    missed_visits = recency * visits / (tenure - recency + QUARTER_DAYS)
    raw_features = (recency, tenure, visits, F.col("recent_visits"), missed_visits)
    features = [F.sqrt(recency), *map(F.log1p, raw_features)]
    training_df = labeled_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("churned").cast("int").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_df)
    # Round the coefficients for reproducibility: their last digits depend on task completion order.
    intercept, *weights = (
        round(float(w), 6) for w in (model.intercept, *model.coefficients)
    )
    log_odds = intercept + sum(f * w for f, w in zip(features, weights, strict=True))
    return 1 / (1 + F.exp(-log_odds))


def cluster_customers(
    sales: DataFrame, as_of: date, num_clusters: int = 5
) -> DataFrame:
    """Cluster customers with k-means on the standardized logs of recency, frequency and spend."""
    rfm_cols = ("days_silent", "sale_rows", "revenue")
    is_paid_sale = (
        all_not_null("customer_id")
        & (F.col("sold_at") < timestamp_ntz_literal(as_of))
        & (F.col("revenue") > 0)
    )
    rfm_df = materialize(
        sales.filter(is_paid_sale)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("sale_date")).alias("days_silent"),
            F.count("*").alias("sale_rows"),
            F.sum("revenue").alias("revenue"),
        )
    )
    log_features = [F.log(name) for name in rfm_cols]
    stats = rfm_df.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    scaled_features = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(log_features, stats, strict=True)
        if stddev and stddev > 1e-12
    ]
    if not scaled_features:
        return rfm_df.withColumn("cluster_id", F.lit(0))
    features_df = rfm_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_clusters, maxIter=50, tol=0.01, seed=0, predictionCol="cluster_id"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
