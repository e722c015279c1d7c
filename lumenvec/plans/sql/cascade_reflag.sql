-- Flags of instructors and courses, raised where the text differs from the earlier one.
WITH c AS (
    SELECT 'now' AS state, id, course_id, course_name, subject, catalog_section, semester, year, enrollment, responses FROM courses
    UNION ALL SELECT 'before', id, course_id, course_name, subject, catalog_section, semester, year, enrollment, responses FROM courses_before
), i AS (
    SELECT 'now' AS state, id, name FROM instructors UNION ALL SELECT 'before', id, name FROM instructors_before
), l AS (
    SELECT 'now' AS state, instructor_id, course_id FROM course_instructors
    UNION ALL SELECT 'before', instructor_id, course_id FROM course_instructors_before
), labels AS (
    SELECT l.state, l.instructor_id AS id,
           list_sort(list(DISTINCT c.course_id || ': ' || c.course_name || ' (' || c.semester || ' ' || c.year || ')')) AS listed
    FROM l JOIN c ON c.state = l.state AND c.id = l.course_id
    WHERE c.course_id || c.course_name || c.semester || c.year IS NOT NULL GROUP BY ALL
), names AS (
    SELECT l.state, l.course_id AS id, list_sort(list(DISTINCT i.name)) AS listed
    FROM l JOIN i ON i.state = l.state AND i.id = l.instructor_id WHERE i.name IS NOT NULL GROUP BY ALL
), texts AS (
    SELECT 'instructors' AS entity, i.state, i.id,
           coalesce(i.name, 'None') || '. ' || coalesce(array_to_string(labels.listed, ' | '), 'None') AS text
    FROM i LEFT JOIN labels ON labels.state = i.state AND labels.id = i.id
    UNION ALL
    SELECT 'courses', c.state, c.id,
           coalesce(c.course_id, 'None') || ' Course name: ' || coalesce(c.course_name, 'None') || '. Subject: '
           || coalesce(c.subject, 'None') || '. Section: ' || coalesce(c.catalog_section, 'None') || '. Term: '
           || coalesce(c.semester, 'None') || ' ' || coalesce(c.year::VARCHAR, 'None') || '. Enrollment: '
           || coalesce(c.enrollment::VARCHAR, 'None') || ' students, ' || coalesce(c.responses::VARCHAR, 'None')
           || ' responses. Instructors: ' || coalesce(nullif(array_to_string(names.listed, ', '), ''), 'None')
    FROM c LEFT JOIN names ON names.state = c.state AND names.id = c.id
), due AS (
    SELECT entity, id FROM texts AS t WHERE state = 'now' AND NOT EXISTS (
        SELECT 1 FROM texts AS b WHERE b.state = 'before' AND b.entity = t.entity AND b.id = t.id AND b.text = t.text)
), flags AS (
    SELECT 'instructors' AS entity, id, embedding_needed FROM instructors
    UNION ALL SELECT 'courses', id, embedding_needed FROM courses
)
SELECT f.entity, f.id,
       CASE WHEN f.embedding_needed = false AND d.id IS NOT NULL THEN true ELSE f.embedding_needed END AS embedding_needed
FROM flags f LEFT JOIN (SELECT DISTINCT * FROM due) d ON d.entity = f.entity AND d.id = f.id
