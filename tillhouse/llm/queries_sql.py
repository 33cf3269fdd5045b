"""DuckDB SQL for the only report in this package that it can fully express."""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    )
    SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
    FROM (
        SELECT asked.vec_id AS query_id, other.vec_id,
               list_inner_product(asked.steps, other.steps)::BIGINT AS score
        FROM vectors asked JOIN vectors other ON other.vec_id <> asked.vec_id
        WHERE asked.vec_id % 50 = 0)
    WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
    QUALIFY rank <= 5"""
