"""Product families (connected components) and centrality in the co-purchase graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import zero_if_null
from tillhouse.operators.baskets import (
    CHECKOUT_KEY,
    PAIR_KEY,
    BulkGroups,
    Checkouts,
    symmetrize_pairs,
    join_product_column,
)
from tillhouse.operators.graph import connected_components, weighted_pagerank
from tillhouse.operators.skew import lookup_join, salt_counts, salted_join
from tillhouse.sources.scratch import materialize, materialize_if_large


def product_families(
    checkouts: Checkouts, min_shared_checkouts: int = 3, min_overlap_percent: int = 2
) -> DataFrame:
    """Assign each product to a family: its connected component in the co-purchase graph.

    An edge requires at least `min_shared_checkouts` shared checkouts and a Jaccard similarity of
    at least `min_overlap_percent` percent. A family's id is its smallest product id.
    """
    products = materialize(checkouts.products())
    candidates = checkouts.ordinary_pairs()
    if checkouts.bulk_items is not None:
        groups = BulkGroups(checkouts, products)
        pair_totals = groups.with_shared(materialize(candidates)).selectExpr(
            *PAIR_KEY, "together + in_bulk"
        )
        candidates = _spanning_pairs(
            groups, min_shared_checkouts, min_overlap_percent
        ).union(pair_totals)
    frequent_pairs = materialize_if_large(
        candidates.filter(F.col("together") >= min_shared_checkouts)
    )
    pairs = join_product_column(frequent_pairs, products, "checkouts")
    union_size = F.col("checkouts_a") + F.col("checkouts_b") - F.col("together")
    edges = pairs.filter(F.col("together") * 100 >= union_size * min_overlap_percent)
    members = connected_components(edges.select(*PAIR_KEY)).toDF(
        "product_id", "family_id"
    )
    members_with_size = lookup_join(
        members, members.groupBy("family_id").count(), ["family_id"]
    )
    return products.join(members_with_size, "product_id", "left").select(
        "product_id",
        F.coalesce("family_id", "product_id").alias("family_id"),
        F.coalesce("count", F.lit(1)).alias("family_size"),
    )


def _spanning_pairs(
    groups: BulkGroups, min_shared_checkouts: int, min_overlap_percent: int
) -> DataFrame:
    """Return a sparse set of pairs that preserves the connectivity from bulk checkouts alone.

    A leader has the fewest checkouts in its group, so it has an edge to every product that a member
    does. It is enough to pair the leaders, then pair each member with the leader that gives it the
    largest margin over the overlap threshold.
    """
    leader_pairs = materialize(groups.partners(min_shared_checkouts))
    checkout_counts = groups.members.selectExpr("product_id AS partner", "checkouts")
    shared_count = F.col("together")
    margin = (
        shared_count * (100 + min_overlap_percent)
        - F.col("checkouts") * min_overlap_percent
    )
    best_partners = (
        lookup_join(leader_pairs, checkout_counts, ["partner"], "inner")
        .groupBy("leader")
        .agg(F.max(F.struct(margin, "partner", shared_count)).alias("best"))
    )
    matched = lookup_join(
        groups.members, materialize_if_large(best_partners), ["leader"], "inner"
    )
    member_pairs = matched.select("product_id", "best.partner", "best.together")
    return leader_pairs.union(member_pairs).toDF(*PAIR_KEY, "together")


def product_centrality(checkouts: Checkouts) -> DataFrame:
    """Compute each product's degree, strength and PageRank, weighting edges by shared checkouts."""
    products = checkouts.products().filter(F.col("strength") > 0)
    graph = _CoPurchaseGraph(checkouts)
    nodes = products.select(F.col("product_id").alias("node"), "strength")
    scores = weighted_pagerank(nodes, graph.pass_on)

    # Strength counts a neighbour once per shared checkout; subtract duplicates to get the degree.
    duplicates = graph.ordinary.selectExpr("node", "together - 1 AS repeats")
    if checkouts.bulk_items is not None:
        duplicates = _bulk_duplicate_neighbour_counts(
            BulkGroups(checkouts, products), graph.ordinary
        )
    duplicate_totals = duplicates.groupBy("node").agg(F.sum("repeats").alias("repeats"))
    return scores.join(duplicate_totals, "node", "left").select(
        F.col("node").alias("product_id"),
        (F.col("strength") - zero_if_null("repeats")).alias("neighbours"),
        "strength",
        "score",
    )


def _bulk_duplicate_neighbour_counts(
    groups: BulkGroups, ordinary_edges: DataFrame
) -> DataFrame:
    """Return partial counts of each ``node``'s co-occurrences beyond the first per neighbour.

    Duplicates within bulk checkouts are counted per group. Each ordinary co-occurrence adds one
    more, except the first for a pair that shares no bulk checkout.
    """
    group_sizes = groups.leaders.selectExpr("leader AS partner", "members")
    neighbour_count = F.col("members") - (F.col("leader") == F.col("partner")).cast(
        "int"
    )
    group_counts = (
        lookup_join(
            materialize_if_large(groups.partners(2)), group_sizes, ["partner"], "inner"
        )
        .groupBy("leader")
        .agg(F.sum((F.col("together") - 1) * neighbour_count).alias("repeats"))
    )
    bulk_counts = lookup_join(
        groups.members, materialize_if_large(group_counts), ["leader"], "inner"
    )
    pairs = groups.with_shared(
        ordinary_edges.filter("node < neighbour").toDF(*PAIR_KEY, "together")
    )
    ordinary_counts = symmetrize_pairs(pairs).selectExpr(
        "node", "together - int(in_bulk = 0) AS repeats"
    )
    return ordinary_counts.union(bulk_counts.select("product_id", "repeats"))


class _CoPurchaseGraph:
    """Product co-purchase graph. Bulk checkouts are kept as hyperedges, not expanded into pairs."""

    def __init__(self, checkouts: Checkouts):
        self.ordinary = materialize(symmetrize_pairs(checkouts.ordinary_pairs()))
        self._hub_salts = salt_counts(self.ordinary, ["node"])
        self._bulk: DataFrame | None = None
        self._bulk_hub_salts: Column | None = None
        self._giant_salts: Column | None = None
        if checkouts.bulk_items is not None:
            self._bulk = checkouts.bulk_items.select(
                *CHECKOUT_KEY, F.col("product_id").alias("node")
            )
            self._bulk_hub_salts = salt_counts(self._bulk, ["node"])
            self._giant_salts = salt_counts(self._bulk, CHECKOUT_KEY)

    def pass_on(self, shares: DataFrame) -> DataFrame:
        """Propagate each node's PageRank ``share`` to its neighbours, once per shared checkout."""
        edge_shares = salted_join(
            self.ordinary, shares, ["node"], "inner", self._hub_salts
        )
        contributions = edge_shares.selectExpr(
            "neighbour AS node", "together * share AS amount"
        )
        if self._bulk is None:
            return contributions
        items = salted_join(self._bulk, shares, ["node"], "inner", self._bulk_hub_salts)
        totals = items.groupBy(*CHECKOUT_KEY).agg(F.sum("share").alias("total"))
        with_totals = salted_join(
            items, totals, CHECKOUT_KEY, "inner", self._giant_salts
        )
        return contributions.unionByName(
            with_totals.selectExpr("node", "total - share AS amount")
        )
