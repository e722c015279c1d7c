-- How entity rows and vector rows line up, per entity.
WITH m AS (
    SELECT 'comments' AS entity, e.id IS NOT NULL AS e, v.comment_id IS NOT NULL AS v, e.embedding_needed AS f
    FROM comments e FULL OUTER JOIN comment_embeddings v ON v.comment_id = e.id
    UNION ALL SELECT 'ratings', e.id IS NOT NULL, v.rating_id IS NOT NULL, e.embedding_needed
    FROM ratings e FULL OUTER JOIN rating_embeddings v ON v.rating_id = e.id
    UNION ALL SELECT 'instructors', e.id IS NOT NULL, v.instructor_id IS NOT NULL, e.embedding_needed
    FROM instructors e FULL OUTER JOIN instructor_embeddings v ON v.instructor_id = e.id
    UNION ALL SELECT 'courses', e.id IS NOT NULL, v.course_id IS NOT NULL, e.embedding_needed
    FROM courses e FULL OUTER JOIN course_embeddings v ON v.course_id = e.id
)
SELECT entity,
       CAST(count(*) FILTER (WHERE e) AS BIGINT) AS entity_rows,
       CAST(count(*) FILTER (WHERE e AND v) AS BIGINT) AS with_vector,
       CAST(count(*) FILTER (WHERE e AND (f IS NULL OR f)) AS BIGINT) AS pending,
       CAST(count(*) FILTER (WHERE e AND v AND (f IS NULL OR f)) AS BIGINT) AS stale,
       CAST(count(*) FILTER (WHERE e AND f = false AND NOT v) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE v) AS BIGINT) AS vector_rows,
       CAST(count(*) FILTER (WHERE v AND NOT e) AS BIGINT) AS orphans
FROM m GROUP BY entity
