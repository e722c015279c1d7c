-- Rows marked embedded without a stored vector.
SELECT 'comments' AS entity, id FROM comments WHERE embedding_needed = false AND id NOT IN (SELECT comment_id FROM comment_embeddings)
UNION ALL SELECT 'ratings', id FROM ratings WHERE embedding_needed = false AND id NOT IN (SELECT rating_id FROM rating_embeddings)
UNION ALL SELECT 'instructors', id FROM instructors WHERE embedding_needed = false AND id NOT IN (SELECT instructor_id FROM instructor_embeddings)
UNION ALL SELECT 'courses', id FROM courses WHERE embedding_needed = false AND id NOT IN (SELECT course_id FROM course_embeddings)
