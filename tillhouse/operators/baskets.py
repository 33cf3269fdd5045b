"""Market basket analysis: products bought in the same checkout.

A checkout is the set of products one customer bought at one timestamp. Ordinary checkouts have a
bounded row count, so generating their pairs takes linear time overall. Larger, bulk checkouts are
stored as one row per product, and their pairs are only evaluated where they can affect a result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import exact_mean, zero_if_null
from tillhouse.functions.calendar import event_date
from tillhouse.operators.frames import all_not_null
from tillhouse.operators.skew import lookup_join, many_to_many_join, shuffle_partitions
from tillhouse.sources.scratch import materialize, materialize_if_large

CHECKOUT_KEY = ("customer_id", "sold_at")
ITEM_KEY = (*CHECKOUT_KEY, "product_id")
PAIR_KEY = ("product_a", "product_b")
MAX_BASKET_ROWS = 64


@dataclass(frozen=True)
class Checkouts:
    """Sales grouped into checkouts, materialized once for reuse across analyses.

    `baskets` has the sorted ``products`` of each ordinary checkout. `bulk_items` has one row per
    bulk checkout and product, with the checkout's ``size``; None if there are no bulk checkouts.
    """

    baskets: DataFrame
    bulk_items: DataFrame | None

    @classmethod
    def from_sales(
        cls, sales: DataFrame, max_basket_rows: int = MAX_BASKET_ROWS
    ) -> Checkouts:
        items = sales.filter(all_not_null(*ITEM_KEY)).select(*ITEM_KEY)
        sizes = items.groupBy(*CHECKOUT_KEY).count()
        bulk_keys = materialize_if_large(
            sizes.filter(F.col("count") > max_basket_rows).select(*CHECKOUT_KEY)
        )
        bulk_items = None
        if not bulk_keys.isEmpty():
            bulk_rows = materialize(
                lookup_join(items, bulk_keys, CHECKOUT_KEY, "semi").distinct()
            )
            sizes = materialize_if_large(
                bulk_rows.groupBy(*CHECKOUT_KEY).agg(F.count("*").alias("size"))
            )
            bulk_items = materialize(
                lookup_join(bulk_rows, sizes, CHECKOUT_KEY, "inner")
            )
            items = lookup_join(items, sizes, CHECKOUT_KEY, "anti")
        products = F.sort_array(F.collect_set("product_id")).alias("products")
        baskets = items.groupBy(*CHECKOUT_KEY).agg(products).select("products")
        return cls(materialize(baskets), bulk_items)

    def count(self) -> int:
        """Return the number of checkouts."""
        if self.bulk_items is None:
            return self.baskets.count()
        return (
            self.baskets.count()
            + self.bulk_items.select(*CHECKOUT_KEY).distinct().count()
        )

    def products(self) -> DataFrame:
        """Count each product's ``checkouts`` and the other items in them (``strength``)."""
        items = self.baskets.select(
            F.size("products").alias("size"), F.explode("products").alias("product_id")
        )
        if self.bulk_items is not None:
            items = items.unionByName(self.bulk_items.select("size", "product_id"))
        return items.groupBy("product_id").agg(
            F.count("*").alias("checkouts"), F.sum(F.col("size") - 1).alias("strength")
        )

    def ordinary_pairs(self) -> DataFrame:
        """Count the ordinary checkouts containing each product pair, as ``together``."""
        return _count_pairs(_generate_basket_pairs(self.baskets))

    def pairs(self, min_support: int) -> DataFrame:
        """Return exactly the pairs that co-occur in at least `min_support` checkouts of any size.

        Uses prefix filtering: if each product skips its largest `min_support` - 1 bulk checkouts,
        a qualifying pair still co-occurs in its smallest shared checkout. Only these candidates are
        looked up in the skipped checkouts, which avoids enumerating the pairs of the largest ones.
        """
        basket_pairs = _generate_basket_pairs(self.baskets)
        if self.bulk_items is None:
            return _count_pairs(basket_pairs).filter(F.col("together") >= min_support)
        largest_first = Window.partitionBy("product_id").orderBy(
            F.desc("size"), *CHECKOUT_KEY
        )
        ranked = self.bulk_items.withColumn("place", F.row_number().over(largest_first))
        skipped = materialize(
            ranked.filter(F.col("place") < min_support).select(*ITEM_KEY)
        )
        prefix_items = lookup_join(self.bulk_items, skipped, ITEM_KEY, "anti")
        candidates = materialize(
            _count_pairs(basket_pairs.unionByName(_generate_bulk_pairs(prefix_items)))
        )
        return _with_skipped_checkouts(
            candidates, skipped, self.bulk_items, min_support
        )


class BulkGroups:
    """Products grouped by the exact set of bulk checkouts they appear in.

    All members of a group have the same bulk co-occurrence counts, so each group is represented by
    a ``leader``: the member with the fewest ``checkouts``. `members` has one row per product, and
    `leaders` has one per group, with its ``members`` and ``bulk_checkouts`` counts.
    """

    def __init__(self, checkouts: Checkouts, products: DataFrame):
        # Identify each set of checkouts by two 64-bit digests, as it may be too large to collect.
        digest_cols = ("first_digest", "second_digest")
        digest_exprs = (
            F.bit_xor(F.xxhash64(F.lit(name), *CHECKOUT_KEY)).alias(name)
            for name in digest_cols
        )
        signatures = materialize_if_large(
            checkouts.bulk_items.groupBy("product_id")
            .agg(F.count("*").alias("bulk_checkouts"), *digest_exprs)
            .join(products.select("product_id", "checkouts"), "product_id")
        )
        signature_cols = ["bulk_checkouts", *digest_cols]
        self.leaders = materialize(
            signatures.groupBy(*signature_cols).agg(
                F.min(F.struct("checkouts", "product_id"))["product_id"].alias(
                    "leader"
                ),
                F.count("*").alias("members"),
            )
        )
        self.members = materialize(
            lookup_join(signatures, self.leaders, signature_cols, "inner").drop(
                *digest_cols
            )
        )
        leader_ids = self.leaders.select(F.col("leader").alias("product_id"))
        items = materialize_if_large(
            lookup_join(checkouts.bulk_items, leader_ids, ["product_id"], "semi")
        )
        sizes = items.groupBy(*CHECKOUT_KEY).agg(F.count("*").alias("size"))
        items_with_size = materialize(
            lookup_join(items.drop("size"), sizes, CHECKOUT_KEY, "inner")
        )
        self._of_leaders = Checkouts(checkouts.baskets.limit(0), items_with_size)

    def partners(self, min_support: int) -> DataFrame:
        """Return leader pairs, including self-pairs, in at least `min_support` bulk checkouts."""
        self_pairs = self.leaders.selectExpr(
            "leader", "leader AS partner", "bulk_checkouts AS together"
        )
        cross_group_pairs = symmetrize_pairs(self._of_leaders.pairs(min_support))
        return self_pairs.filter(F.col("together") >= min_support).union(
            cross_group_pairs
        )

    def with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add ``in_bulk``, the number of bulk checkouts containing both products of each pair."""
        group = F.struct("bulk_checkouts", "leader").alias("group")
        pairs_with_groups = join_product_column(
            pairs, self.members.select("product_id", group), "group"
        )
        rarer_leader, other_leader = (
            fn("group_a", "group_b")["leader"] for fn in (F.least, F.greatest)
        )
        pair_leaders = materialize(
            pairs_with_groups.filter(all_not_null("group_a", "group_b")).select(
                *PAIR_KEY, rarer_leader.alias("rarer"), other_leader.alias("product_id")
            )
        )
        # Use the group with fewer checkouts to probe the other group's checkouts.
        leader_cols = ["rarer", "product_id"]
        items = self._of_leaders.bulk_items.select(*ITEM_KEY)
        rarer_items = items.withColumnRenamed("product_id", "rarer")
        probes = many_to_many_join(
            pair_leaders.select(*leader_cols).distinct(),
            rarer_items,
            ["rarer"],
            "inner",
        )
        shared_counts = (
            lookup_join(probes, items, ITEM_KEY, "semi").groupBy(*leader_cols).count()
        )
        pair_counts = lookup_join(
            pair_leaders, materialize_if_large(shared_counts), leader_cols, "inner"
        )
        return pairs.join(pair_counts, list(PAIR_KEY), "left").select(
            *pairs.columns, zero_if_null("count").alias("in_bulk")
        )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as ``node`` and ``neighbour``, keeping other columns."""
    directed_edges = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in (PAIR_KEY, PAIR_KEY[::-1])
    )
    return pairs.select(
        F.inline(F.array(*directed_edges)), *pairs.drop(*PAIR_KEY).columns
    )


def summarize_checkouts(sales: DataFrame) -> DataFrame:
    """Summarize checkout size and value per month and channel. The marts' ticket is per item."""
    checkouts = (
        sales.filter(all_not_null(*CHECKOUT_KEY))
        .groupBy(*CHECKOUT_KEY, "channel")
        .agg(F.count("*").alias("items"), F.sum("revenue").alias("value"))
    )
    month = F.trunc(event_date(F.col("sold_at")), "month")
    return checkouts.groupBy(month.alias("month_start"), "channel").agg(
        F.count("*").alias("checkouts"),
        F.count_if(F.col("items") > 1).alias("multi_item_checkouts"),
        exact_mean("items").alias("avg_items"),
        exact_mean("value").alias("avg_value"),
    )


def find_frequent_pairs(checkouts: Checkouts, min_support: int = 3) -> DataFrame:
    """Find pairs in at least `min_support` checkouts, with ``lift`` (observed / expected count)."""
    products = materialize_if_large(checkouts.products())
    pairs = join_product_column(
        materialize_if_large(checkouts.pairs(min_support)), products, "checkouts"
    )
    denominator = F.col("checkouts_a").cast("double") * F.col("checkouts_b")
    return pairs.withColumn(
        "lift", F.col("together") * float(checkouts.count()) / denominator
    )


def join_product_column(
    pairs: DataFrame, products: DataFrame, column: str
) -> DataFrame:
    """Join `column` from `products` onto both sides of each pair, suffixed ``_a`` and ``_b``."""
    joined = pairs
    for side in "ab":
        join_key = f"product_{side}"
        lookup = products.select("product_id", column).toDF(
            join_key, f"{column}_{side}"
        )
        joined = lookup_join(joined, lookup, [join_key], skewed_like=pairs)
    return joined


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_KEY).agg(F.count("*").alias("together"))


def _generate_basket_pairs(baskets: DataFrame) -> DataFrame:
    exploded = baskets.filter(F.size("products") > 1).select(
        "products", F.posexplode("products").alias("index", "product_a")
    )
    remaining_products = F.slice("products", F.col("index") + 2, F.size("products"))
    return exploded.select(
        "product_a", F.explode(remaining_products).alias("product_b")
    )


def _generate_bulk_pairs(items: DataFrame) -> DataFrame:
    """Generate bulk item pairs, self-joining basket-sized blocks to spread work across tasks."""
    last_block = F.expr(f"size div {MAX_BASKET_ROWS}")
    blocks = (
        items.withColumn("block", F.pmod(F.hash("product_id"), last_block + 1))
        .groupBy(*CHECKOUT_KEY, "size", "block")
        .agg(F.collect_list("product_id").alias("products"))
        .select(
            *CHECKOUT_KEY,
            "block",
            F.explode(F.sequence(F.lit(0), last_block)),
            "products",
        )
    )
    join_keys = [*CHECKOUT_KEY, "block_a", "block_b"]
    # Set the partition count explicitly, or Spark would coalesce them because the input is small.
    num_partitions = shuffle_partitions(items)
    left = blocks.toDF(*CHECKOUT_KEY, "block_a", "block_b", "firsts").repartition(
        num_partitions, *join_keys
    )
    right = blocks.toDF(*CHECKOUT_KEY, "block_b", "block_a", "seconds").hint("merge")
    return (
        left.join(right, join_keys)
        .select(F.explode("firsts").alias("product_a"), "seconds")
        .select("product_a", F.explode("seconds").alias("product_b"))
        .filter("product_a < product_b")
    )


def _with_skipped_checkouts(
    candidates: DataFrame, skipped: DataFrame, bulk_items: DataFrame, min_support: int
) -> DataFrame:
    """Add shared checkouts skipped by either product to the counts, then apply `min_support`."""
    skips = skipped.groupBy("product_id").agg(
        F.collect_list(F.struct(*CHECKOUT_KEY)).alias("skips")
    )
    skips_a, skips_b = (F.coalesce(name, F.array()) for name in ("skips_a", "skips_b"))
    # Both products skip their largest checkouts, so one list covers all shared skipped checkouts.
    upper_bound = F.col("together") + F.greatest(F.size(skips_a), F.size(skips_b))
    probe_product = F.when(F.array_contains(skips_a, F.col("skip")), F.col("product_b"))
    probes = materialize_if_large(
        join_product_column(candidates, materialize_if_large(skips), "skips")
        .filter(upper_bound >= min_support)
        .withColumn("skip", F.explode_outer(F.array_union(skips_a, skips_b)))
        .withColumn("product_id", probe_product.otherwise(F.col("product_a")))
        .select(*PAIR_KEY, "together", "skip.*", "product_id")
    )
    return (
        lookup_join(probes, bulk_items, ITEM_KEY)
        .groupBy(*PAIR_KEY)
        .agg((F.max("together") + F.count("size")).alias("together"))
        .filter(F.col("together") >= min_support)
    )
