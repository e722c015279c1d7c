-- Every instructor with the distinct labels of linked course sections, code-point order.
WITH labels AS (
    SELECT ci.instructor_id,
           c.course_id || ': ' || c.course_name || ' (' || c.semester || ' ' || CAST(c.year AS VARCHAR) || ')' AS label
    FROM course_instructors ci JOIN courses c ON ci.course_id = c.id
), agg AS (
    SELECT instructor_id, string_agg(DISTINCT label, ' | ' ORDER BY label) AS courses, count(DISTINCT label) AS n
    FROM labels WHERE label IS NOT NULL GROUP BY instructor_id
)
SELECT i.id, i.name, a.courses, CAST(coalesce(a.n, 0) AS BIGINT) AS n_courses
FROM instructors i LEFT JOIN agg a ON a.instructor_id = i.id
