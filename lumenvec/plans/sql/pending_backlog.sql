-- Rows per flag state, per entity.
SELECT entity, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE f) AS BIGINT) AS flag_true,
       CAST(count(*) FILTER (WHERE f IS NULL) AS BIGINT) AS flag_null,
       CAST(count(*) FILTER (WHERE NOT f) AS BIGINT) AS flag_false,
       CAST(count(*) FILTER (WHERE f IS NULL OR f) AS BIGINT) AS pending
FROM (
    SELECT 'comments' AS entity, embedding_needed AS f FROM comments
    UNION ALL SELECT 'ratings', embedding_needed FROM ratings
    UNION ALL SELECT 'instructors', embedding_needed FROM instructors
    UNION ALL SELECT 'courses', embedding_needed FROM courses
) t
GROUP BY entity
