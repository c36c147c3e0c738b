"""DuckDB reference implementations of the queries that can be expressed in SQL."""

# Omits the text checksum because DuckDB has no CRC-32 function.
DOCUMENT_SHARDS = """
WITH sized AS (
    SELECT doc_id, strlen(coalesce(text, '')) + 16 AS size, md5(coalesce(text, '')) AS text_hash
    FROM documents
), laid_out AS (
    SELECT *,
        sum(size) OVER (ORDER BY text_hash, doc_id NULLS FIRST ROWS UNBOUNDED PRECEDING) AS stop
    FROM sized
), placed AS (
    SELECT *, ((2 * stop - size) * 40 // (2 * sum(size) OVER ()))::INTEGER AS shard FROM laid_out
)
SELECT doc_id, size, 'bytes' AS law, shard,
    row_number() OVER (PARTITION BY shard ORDER BY stop) - 1 AS slot, NULL::INTEGER AS grown_shard
FROM placed
"""

NEAREST_EMBEDDINGS = """
WITH whole AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.v, d.v)::BIGINT AS score
    FROM whole q JOIN whole d ON q.vec_id <> d.vec_id AND len(q.v) = len(d.v)
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""
