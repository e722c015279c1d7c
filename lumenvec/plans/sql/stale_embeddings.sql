-- Stored vectors of rows that are pending again.
SELECT 'comments' AS entity, v.comment_id AS key, e.embedding_needed, CAST(v.created_at AS TIMESTAMP) AS created_at
FROM comment_embeddings v JOIN comments e ON e.id = v.comment_id WHERE e.embedding_needed IS NULL OR e.embedding_needed
UNION ALL SELECT 'ratings', v.rating_id, e.embedding_needed, CAST(v.created_at AS TIMESTAMP)
FROM rating_embeddings v JOIN ratings e ON e.id = v.rating_id WHERE e.embedding_needed IS NULL OR e.embedding_needed
UNION ALL SELECT 'instructors', v.instructor_id, e.embedding_needed, CAST(v.created_at AS TIMESTAMP)
FROM instructor_embeddings v JOIN instructors e ON e.id = v.instructor_id WHERE e.embedding_needed IS NULL OR e.embedding_needed
UNION ALL SELECT 'courses', v.course_id, e.embedding_needed, CAST(v.created_at AS TIMESTAMP)
FROM course_embeddings v JOIN courses e ON e.id = v.course_id WHERE e.embedding_needed IS NULL OR e.embedding_needed
