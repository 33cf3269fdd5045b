"""DataFrame graph algorithms, checkpointed per iteration so only a lost executor's tasks rerun."""

import math
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import IterationCheckpointer, materialize

# Most graphs converge within this many standard PageRank iterations; later ones use momentum.
_PLAIN_STEPS = 4


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest node in its component.

    Uses the alternating star operations of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and a long chain converges in O(log n) iterations.
    """
    src, dst = edge_list.columns
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(
        edge_list.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpointer.store(_small_star(checkpointer.store(_large_star(edges))))
    roots = edges.select(F.col("low").alias("high"), "low").distinct()
    return edges.unionByName(roots).toDF("node", "component")


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup_join(edges, _get_min_neighbours(edges, "low"), ["low"])
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _get_min_neighbours(edges, "high"), ["high"], "inner")
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("points"), F.count("*").alias("edges")
    )
    return nodes.filter("points = 1 AND edges > 1").isEmpty()


def weighted_pagerank(
    nodes: DataFrame,
    propagate: Callable[[DataFrame], DataFrame],
    damping: float = 0.85,
    tolerance: float = 0.009,
) -> DataFrame:
    """Compute a PageRank ``score``, averaging 1, for each ``node`` of an undirected graph.

    A node's ``strength`` is its total edge weight. `propagate` takes each node's ``share`` (score
    divided by strength) and returns the ``amount`` a node receives over each edge.

    Errors propagate the same way as scores. Once no score changes by more than `tolerance` times
    its node's guaranteed incoming contribution, all scores are within that relative tolerance of
    the solution. Momentum (the heavy-ball method) cuts the iteration count to about a third on the
    slowest-converging graphs.
    """
    strength = F.col("strength")
    share = F.col("share")
    updated_share = F.col("stepped")
    # Initialize scores from strength, which approximates the solution in an undirected graph.
    nodes = materialize(nodes)
    initial_share = (1 - damping) / strength + damping / nodes.agg(
        F.avg(strength)
    ).scalar()
    state = nodes.withColumns({"share": initial_share, "before": initial_share})
    min_share = 0.0
    checkpointer = IterationCheckpointer()
    for iteration in count(1):
        state = checkpointer.store(
            state.unionByName(
                propagate(state.select("node", "share")), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(
                *(F.max(name).alias(name) for name in ("strength", "share", "before")),
                ((1 - damping + damping * F.sum("amount")) / F.max(strength)).alias(
                    "stepped"
                ),
            )
        )
        min_contribution = (1 - damping) * (1 + strength * min_share) / 2
        residual = F.abs(updated_share - share) * strength / min_contribution
        max_residual, min_share = state.agg(
            F.max(residual), F.min(updated_share)
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return state.select(
                "node", "strength", (updated_share * strength).alias("score")
            )
        min_share = max(min_share, 0.0)
        momentum = (
            0.0 if iteration < _PLAIN_STEPS else 2 / (1 + math.sqrt(1 - damping**2)) - 1
        )
        next_share = updated_share + momentum * (updated_share - F.col("before"))
        state = state.select(
            "node", "strength", next_share.alias("share"), share.alias("before")
        )
