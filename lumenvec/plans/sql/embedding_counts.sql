-- Rows of each stored vector table.
SELECT 'comment_embeddings' AS table_name, CAST(count(*) AS BIGINT) AS n FROM comment_embeddings
UNION ALL SELECT 'rating_embeddings', CAST(count(*) AS BIGINT) FROM rating_embeddings
UNION ALL SELECT 'instructor_embeddings', CAST(count(*) AS BIGINT) FROM instructor_embeddings
UNION ALL SELECT 'course_embeddings', CAST(count(*) AS BIGINT) FROM course_embeddings
