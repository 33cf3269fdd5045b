"""Product recommendations based on each customer's category affinity."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import timestamp_ntz_literal
from tillhouse.operators.frames import all_not_null
from tillhouse.operators.marts import deduplicate_products
from tillhouse.operators.ordered import SplitWindow, rank_rows
from tillhouse.operators.skew import hot_key_condition, lookup_join, shuffle_partitions
from tillhouse.sources.scratch import materialize, materialize_if_large

# Weight, in purchases, of the global popularity prior that smooths each customer's affinity.
PRIOR_PURCHASES = 3

_RANKS_PER_ROW = 10_000


def recommend_products(
    sales: DataFrame, products: DataFrame, cutoff: date, top_k: int = 10
) -> DataFrame:
    """Recommend the `top_k` products that others bought before `cutoff` and the customer didn't.

    A product's score is its share of its category's buyers times the number of products the
    customer bought in that category, plus a global popularity prior. The ranking is exact without
    scoring every product: with n products bought from a list, only its top n + `top_k` can qualify.
    """
    purchases = sales.filter(
        all_not_null("customer_id", "product_id")
        & (F.col("sold_at") < timestamp_ntz_literal(cutoff))
    )
    categories = materialize_if_large(
        deduplicate_products(products).select("product_id", "category")
    )
    pairs = purchases.select("customer_id", "product_id").distinct()
    purchased = materialize(
        lookup_join(pairs, categories, ["product_id"], skewed_like=purchases)
    )

    popularity_order = [F.desc("buyers"), "product_id"]
    popularity = purchased.groupBy("product_id", "category").agg(
        F.count("*").alias("buyers")
    )
    prior = F.col("buyers") * (PRIOR_PURCHASES / max(purchased.count(), 1))
    global_ranking = rank_rows(popularity, popularity_order, "place").withColumn(
        "prior", prior
    )

    categorized = global_ranking.filter(all_not_null("category"))
    totals = categorized.groupBy("category").agg(
        F.sum("buyers").alias("category_buyers")
    )
    with_totals = lookup_join(categorized, materialize_if_large(totals), ["category"])
    category_window = SplitWindow(
        ["category"], popularity_order, hot_key_condition(categorized, ["category"])
    )
    category_ranking = materialize(
        category_window.running_sum(with_totals, place=F.lit(1))
    )

    affinity = F.col("owned") * F.col("buyers") / F.col("category_buyers")
    category_candidates = _generate_candidates(
        purchased, category_ranking, ["category"], top_k
    ).select("customer_id", "product_id", (affinity + F.col("prior")).alias("score"))
    global_candidates = _generate_candidates(
        purchased, global_ranking, [], top_k
    ).select("customer_id", "product_id", F.col("prior").alias("score"))
    # Purchased products are unioned in with a null score, which excludes them from the result.
    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        category_candidates.unionByName(global_candidates)
        .unionByName(purchased.drop("category"), allowMissingColumns=True)
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.every(all_not_null("score")).alias("is_new"),
        )
        .filter("is_new")
        .select(
            "customer_id",
            F.row_number().over(score_window).alias("line_no"),
            "product_id",
        )
        .filter(F.col("line_no") <= top_k)
    )


def _generate_candidates(
    purchased: DataFrame, ranking: DataFrame, keys: list[str], top_k: int
) -> DataFrame:
    """Return the top n + `top_k` products of each ranked list a customer bought n products from.

    The walk-in account has bought nearly everything, so long lists are split across tasks to
    avoid skew.
    """
    counts = materialize_if_large(
        purchased.groupBy("customer_id", *keys).agg(F.count("*").alias("owned"))
    )
    max_rank = F.col("owned") + top_k
    chunk_end = F.least(F.col("first") + (_RANKS_PER_ROW - 1), max_rank)
    candidate_ranks = (
        counts.withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW)))
        )
        .repartition(shuffle_partitions(purchased), "customer_id", *keys, "first")
        .withColumn("place", F.explode(F.sequence("first", chunk_end)))
    )
    return lookup_join(candidate_ranks, ranking, [*keys, "place"], "inner")
