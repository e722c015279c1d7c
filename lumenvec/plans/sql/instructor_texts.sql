-- The sentence of each pending instructor with the labels of the sections they teach.
WITH labels AS (
    SELECT ci.instructor_id,
           c.course_id || ': ' || c.course_name || ' (' || c.semester || ' ' || CAST(c.year AS VARCHAR) || ')' AS label
    FROM course_instructors ci JOIN courses c ON ci.course_id = c.id
), agg AS (
    SELECT instructor_id, string_agg(DISTINCT label, ' | ' ORDER BY label) AS courses
    FROM labels WHERE label IS NOT NULL GROUP BY instructor_id
)
SELECT i.id,
       'Instructor: ' || coalesce(i.name, 'None') || '. Teaches courses: ' || coalesce(a.courses, 'None') AS text
FROM instructors i LEFT JOIN agg a ON a.instructor_id = i.id
WHERE i.embedding_needed IS NULL OR i.embedding_needed
