-- Every course section with the distinct names of its instructors, code-point order.
WITH names AS (
    SELECT ci.course_id AS cid, i.name
    FROM course_instructors ci JOIN instructors i ON ci.instructor_id = i.id
    WHERE i.name IS NOT NULL
), agg AS (
    SELECT cid, string_agg(DISTINCT name, ', ' ORDER BY name) AS instructors, count(DISTINCT name) AS n
    FROM names GROUP BY cid
)
SELECT c.id, c.course_id, a.instructors, CAST(coalesce(a.n, 0) AS BIGINT) AS n_instructors
FROM courses c LEFT JOIN agg a ON a.cid = c.id
