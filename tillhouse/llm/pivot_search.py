"""Exact top-k inner product search using an index of distances to pivots.

By the triangle inequality, the distance between two vectors is at least the difference between
their distances to any pivot. The largest such difference gives a lower bound on their distance,
and hence an upper bound on their inner product. Candidates are scored in descending order of
upper bound until all remaining bounds are below the k-th
best score (Micó, Oncina and Vidal, "A new version of the nearest-neighbour approximating and
eliminating search algorithm", 1994).

Queries and candidates are both partitioned into blocks, and each task searches one pair of blocks
at a time. Neither table is collected or broadcast.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.llm.texts import list_array
from tillhouse.sources.scratch import materialize

# Tolerance relative to the squared norms used in a bound; well above its floating-point error.
_BOUND_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True, eq=False)
class PivotIndex:
    """Index of valid vectors, with columns ``id``, ``vector`` and ``distances`` to the `pivots`."""

    rows: DataFrame
    pivots: np.ndarray


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x), or null if x is not finite."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(scale * x.cast("double")))
    )


def build_pivot_index(
    vectors: DataFrame, pivots: int = 32, sample_size: int = 2048
) -> PivotIndex:
    """Build a pivot index over the ``embedding`` of each ``vec_id``.

    Pivots are selected by farthest-first traversal of `sample_size` sampled vectors. They affect
    how many candidates a search can prune, but never its results.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate
    ids are deduplicated by keeping the greatest vector. Shorter vectors are zero-padded.
    """
    valid_df = _clean_vectors(vectors)
    sample = valid_df.orderBy(F.xxhash64("id"), "id").limit(sample_size).toArrow()
    pivot_vectors = _farthest_first(_to_matrix(sample["vector"]).astype(float), pivots)
    return PivotIndex(
        materialize(_with_distances(valid_df, pivot_vectors)), pivot_vectors
    )


def search_top_k(
    queries: DataFrame, index: PivotIndex, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return up to `k` ids with the highest inner product per query, excluding the query's own id.

    `queries` are cleaned as in `build_pivot_index`. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``; ties go to the smaller id. If both sides are integer vectors, the
    score is an exact long, clamped to the int64 range. Otherwise it is a double.
    """
    query_df = materialize(_with_distances(_clean_vectors(queries), index.pivots))
    block_counts = [
        max(1, math.ceil(df.count() / block_rows)) for df in (query_df, index.rows)
    ]
    block_id = [
        F.pmod(F.xxhash64("id"), F.lit(count)).cast("int") for count in block_counts
    ]
    all_block_ids = [
        F.explode(F.sequence(F.lit(0), F.lit(count - 1))) for count in block_counts
    ]
    left = query_df.select(
        "*", block_id[0].alias("row"), all_block_ids[1].alias("column")
    )
    right = index.rows.select(
        "*", all_block_ids[0].alias("row"), block_id[1].alias("column")
    )

    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    is_exact = left_types["vector"] == right_types["vector"] == "array<bigint>"
    scored_df = (
        left.groupBy("row", "column")
        .cogroup(right.groupBy("row", "column"))
        .applyInArrow(
            lambda left_block, right_block: _search_blocks(
                left_block, right_block, k, is_exact
            ),
            f"query_id {left_types['id']}, vec_id {right_types['id']}, "
            f"score {'long' if is_exact else 'double'}",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return scored_df.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_integral = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )
    vector = F.col("embedding").cast("array<long>" if is_integral else "array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return (
        vectors.filter(F.isnotnull("vec_id") & is_finite)
        .groupBy(F.col("vec_id").alias("id"))
        .agg(F.max(vector).alias("vector"))
    )


def _with_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def pivot_distances(vectors: pa.Array) -> pa.Array:
        points, padded_pivots = _pad_to_same_width(
            [_to_matrix(vectors).astype(float), pivots]
        )
        distances = np.stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in padded_pivots], 1
        )
        return list_array(
            np.arange(len(points) + 1) * len(padded_pivots), distances.ravel()
        )

    return df.withColumn("distances", pivot_distances("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix


def _pad_to_same_width(matrices: Sequence[np.ndarray]) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])]) for matrix in matrices
    ]


def _farthest_first(points: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting with the origin."""
    pivots = [np.zeros(points.shape[1])]
    min_distances = np.linalg.norm(points, axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _search_blocks(
    queries: pa.Table, candidates: pa.Table, k: int, is_exact: bool
) -> pa.Table:
    """Return the top `k` matches in a candidate block for each query in a query block."""
    candidates = candidates.sort_by("id")
    query_indices, cand_indices, scores = [], [], []
    if len(queries) and len(candidates):
        query_vecs, cand_vecs = _pad_to_same_width(
            [_to_matrix(block["vector"]) for block in (queries, candidates)]
        )
        query_sq_norms, cand_sq_norms = (
            (vecs.astype(float) ** 2).sum(1) for vecs in (query_vecs, cand_vecs)
        )
        # Doubles are fastest to multiply, but only represent integers exactly up to 2**53.
        needs_python_ints = (
            is_exact and query_sq_norms.max() * cand_sq_norms.max() >= 2.0**104
        )
        query_vecs, cand_vecs = (
            vecs.astype(object if needs_python_ints else float)
            for vecs in (query_vecs, cand_vecs)
        )
        cand_distances = np.ascontiguousarray(_to_matrix(candidates["distances"]).T)
        max_cand_distance = cand_distances.max()
        self_indices = (
            pc.index_in(queries["id"], candidates["id"]).fill_null(-1).to_numpy()
        )
        for row, query_distances in enumerate(_to_matrix(queries["distances"])):
            min_distances = np.abs(cand_distances - query_distances[:, None]).max(
                axis=0
            )
            tolerance = (
                _BOUND_TOLERANCE * max(max_cand_distance, query_distances.max()) ** 2
            )
            upper_bounds = (
                query_sq_norms[row] + cand_sq_norms - min_distances**2
            ) / 2 + tolerance
            top_indices, top_scores, _ = top_k_with_pruning(
                query_vecs[row], cand_vecs, upper_bounds, k, self_indices[row]
            )
            query_indices += [row] * len(top_indices)
            cand_indices += top_indices.tolist()
            scores += top_scores.tolist()
    return pa.table(
        {
            "query_id": queries["id"].take(np.array(query_indices, int)),
            "vec_id": candidates["id"].take(np.array(cand_indices, int)),
            "score": np.array(scores, np.int64 if is_exact else float),
        }
    )


def top_k_with_pruning(
    query: np.ndarray,
    candidates: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
    skip_index: int = -1,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the indices and scores of the top `k` candidates, and the number of candidates scored.

    The candidate at `skip_index` is excluded. A candidate whose upper bound equals the k-th score
    is still scored, since it may win the tie-break.
    """
    pending = np.argsort(-upper_bounds)
    pending = pending[pending != skip_index]
    top_indices = pending[:0]
    scores = np.zeros(0, candidates.dtype)
    num_scored = 0
    while len(pending):
        batch, pending = np.split(pending, [max(4 * k, 2 * num_scored)])
        num_scored += len(batch)
        top_indices = np.append(top_indices, batch)
        scores = np.append(scores, candidates[batch] @ query)
        if scores.dtype == object:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max)
            upper_bounds = upper_bounds.clip(_INT64_INFO.min)
        if len(top_indices) >= k:
            kth_score = np.partition(scores, -k)[-k]
            top_indices = top_indices[scores >= kth_score]
            scores = scores[scores >= kth_score]
            pending = pending[~(upper_bounds[pending] < kth_score)]
    order = np.lexsort((top_indices, -scores))[:k]
    return top_indices[order], scores[order], num_scored
