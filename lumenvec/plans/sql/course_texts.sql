-- The sentence of each pending course section with its instructors' names.
WITH names AS (
    SELECT ci.course_id AS cid, i.name
    FROM course_instructors ci JOIN instructors i ON ci.instructor_id = i.id
    WHERE i.name IS NOT NULL
), agg AS (
    SELECT cid, string_agg(DISTINCT name, ', ' ORDER BY name) AS instructors FROM names GROUP BY cid
)
SELECT c.id,
       'Course code: ' || coalesce(c.course_id, 'None') || ' Course name: ' || coalesce(c.course_name, 'None')
       || '. Subject: ' || coalesce(c.subject, 'None') || '. Section: ' || coalesce(c.catalog_section, 'None')
       || '. Term: ' || coalesce(c.semester, 'None') || ' ' || coalesce(CAST(c.year AS VARCHAR), 'None')
       || '. Enrollment: ' || coalesce(CAST(c.enrollment AS VARCHAR), 'None') || ' students, '
       || coalesce(CAST(c.responses AS VARCHAR), 'None') || ' responses. Instructors: '
       || coalesce(nullif(a.instructors, ''), 'None') AS text
FROM courses c LEFT JOIN agg a ON a.cid = c.id
WHERE c.embedding_needed IS NULL OR c.embedding_needed
