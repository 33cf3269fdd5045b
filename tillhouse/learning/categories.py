"""Category prediction for new or uncategorized products, based on names and brands."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import timestamp_ntz_literal
from tillhouse.operators.frames import all_not_null
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize, materialize_if_large


def predict_categories(products: DataFrame, cutoff: date) -> DataFrame:
    """Predict a category for each product that lacks one or wasn't created before `cutoff`.

    The brand and each name token vote for their most frequent category. Votes are weighted by
    their odds of being correct on the training set, so "sofa" outweighs "grey". Products with no
    known features fall back to the most frequent category overall.
    """
    is_training = all_not_null("category", "created_at") & (
        F.col("created_at") < timestamp_ntz_literal(cutoff)
    )
    deduplicated_df = materialize(
        products.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            *(
                F.min(c).alias(c)
                for c in ("product_name", "brand", "category", "created_at")
            )
        )
    )
    training_df = deduplicated_df.filter(is_training)
    scoring_df = deduplicated_df.filter(~is_training)

    rules = materialize_if_large(_fit_voting_rules(training_df))
    votes = lookup_join(
        _extract_features(scoring_df, "product_id"), rules, ["clue"], "inner"
    )
    scores = votes.groupBy("product_id", "vote").agg(F.sum("weight").alias("weight"))
    rank_window = Window.partitionBy("product_id").orderBy(F.desc("weight"), "vote")
    predictions = scores.withColumn("place", F.row_number().over(rank_window)).filter(
        "place = 1"
    )

    category_counts = training_df.groupBy("category").count()
    fallback_category = (
        category_counts.orderBy(F.desc("count"), "category")
        .limit(1)
        .select("category")
        .scalar()
    )
    return scoring_df.join(predictions, "product_id", "left").select(
        "product_id",
        F.col("category").alias("listed_category"),
        F.coalesce("vote", fallback_category).alias("predicted_category"),
    )


def _extract_features(products: DataFrame, passthrough_col: str) -> DataFrame:
    """Return one row per product and feature (``clue``): a distinct name token or the brand."""
    tokens = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    features = F.array_union(
        F.coalesce(tokens, F.array()), F.array(F.lower(F.trim("brand")))
    )
    return products.select(
        passthrough_col, F.explode(F.array_compact(features)).alias("clue")
    )


def _fit_voting_rules(training_df: DataFrame) -> DataFrame:
    """Return each feature's most frequent category and its vote weight."""
    counts = (
        _extract_features(training_df, "category").groupBy("clue", "category").count()
    )
    top_categories = counts.groupBy("clue").agg(
        F.max(F.struct("count", "category")).alias("best"),
        F.sum("count").alias("total"),
    )
    correct_count = F.col("best.count")
    # Decimal sums are order-independent, so close votes resolve deterministically.
    odds = (correct_count / (F.col("total") - correct_count + 1)).cast("decimal(24,6)")
    return top_categories.select(
        "clue", F.col("best.category").alias("vote"), odds.alias("weight")
    )
