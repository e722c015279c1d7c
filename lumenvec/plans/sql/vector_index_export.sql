-- Usable stored vectors of all four entities with their unit-length form.
WITH v AS (
    SELECT 'comments' AS entity, v.comment_id AS item_id, v.embedding, v.created_at FROM comment_embeddings v JOIN comments e ON e.id = v.comment_id
    UNION ALL SELECT 'ratings', v.rating_id, v.embedding, v.created_at FROM rating_embeddings v JOIN ratings e ON e.id = v.rating_id
    UNION ALL SELECT 'instructors', v.instructor_id, v.embedding, v.created_at FROM instructor_embeddings v JOIN instructors e ON e.id = v.instructor_id
    UNION ALL SELECT 'courses', v.course_id, v.embedding, v.created_at FROM course_embeddings v JOIN courses e ON e.id = v.course_id
)
SELECT entity, item_id, embedding,
       list_transform(embedding::DOUBLE[], lambda x: x / sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]))) AS unit,
       CAST(created_at AS TIMESTAMP) AS created_at
FROM v
WHERE embedding IS NOT NULL AND len(embedding) = 384
  AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
  AND len(list_filter(embedding, lambda x: x <> 0)) > 0
