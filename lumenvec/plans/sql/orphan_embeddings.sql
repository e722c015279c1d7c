-- Stored vectors whose entity row is gone.
SELECT 'comments' AS entity, comment_id AS key, CAST(created_at AS TIMESTAMP) AS created_at
FROM comment_embeddings WHERE comment_id NOT IN (SELECT id FROM comments)
UNION ALL SELECT 'ratings', rating_id, CAST(created_at AS TIMESTAMP)
FROM rating_embeddings WHERE rating_id NOT IN (SELECT id FROM ratings)
UNION ALL SELECT 'instructors', instructor_id, CAST(created_at AS TIMESTAMP)
FROM instructor_embeddings WHERE instructor_id NOT IN (SELECT id FROM instructors)
UNION ALL SELECT 'courses', course_id, CAST(created_at AS TIMESTAMP)
FROM course_embeddings WHERE course_id NOT IN (SELECT id FROM courses)
