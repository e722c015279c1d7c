-- Stored vectors with a problem, and rows without a write time; the first reason applies.
WITH v AS (
    SELECT 'comments' AS entity, comment_id AS key, embedding, created_at FROM comment_embeddings
    UNION ALL SELECT 'ratings', rating_id, embedding, created_at FROM rating_embeddings
    UNION ALL SELECT 'instructors', instructor_id, embedding, created_at FROM instructor_embeddings
    UNION ALL SELECT 'courses', course_id, embedding, created_at FROM course_embeddings
), r AS (
    SELECT entity, key,
           CASE WHEN embedding IS NULL THEN 'null_vector'
                WHEN len(embedding) <> 384 THEN 'wrong_length'
                WHEN len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
                WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero_vector'
                WHEN created_at IS NULL THEN 'no_created_at' END AS reason
    FROM v
)
SELECT entity, key, reason FROM r WHERE reason IS NOT NULL
