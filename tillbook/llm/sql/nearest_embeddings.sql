WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
           list_sum(list_transform(list_zip(query.vector, candidate.vector), lambda pair: pair[1] * pair[2])) AS product
    FROM vectors query JOIN vectors candidate ON query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY coalesce(product, 0) DESC, vec_id) AS INTEGER) AS rank,
       vec_id,
       CAST(coalesce(product, 0) AS BIGINT) AS score
FROM scores
QUALIFY rank <= 5
