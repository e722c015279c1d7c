-- Embedded instructors linked to pending courses.
SELECT i.id, CAST(count(DISTINCT c.id) AS BIGINT) AS pending_courses
FROM instructors i
JOIN course_instructors ci ON ci.instructor_id = i.id
JOIN courses c ON c.id = ci.course_id
WHERE i.embedding_needed = false AND (c.embedding_needed IS NULL OR c.embedding_needed)
GROUP BY i.id
