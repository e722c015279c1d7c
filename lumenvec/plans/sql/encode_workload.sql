-- Per entity: pending rows, distinct texts, their total length and the longest text.
WITH ilabels AS (
    SELECT ci.instructor_id, c.course_id || ': ' || c.course_name || ' (' || c.semester || ' ' || CAST(c.year AS VARCHAR) || ')' AS label
    FROM course_instructors ci JOIN courses c ON ci.course_id = c.id
), iagg AS (
    SELECT instructor_id, string_agg(DISTINCT label, ' | ' ORDER BY label) AS courses FROM ilabels WHERE label IS NOT NULL GROUP BY instructor_id
), cnames AS (
    SELECT ci.course_id AS cid, i.name FROM course_instructors ci JOIN instructors i ON ci.instructor_id = i.id WHERE i.name IS NOT NULL
), cagg AS (SELECT cid, string_agg(DISTINCT name, ', ' ORDER BY name) AS instructors FROM cnames GROUP BY cid),
texts AS (
    SELECT 'comments' AS entity, 'Question: ' || coalesce(question_text, 'None') || '. Comment: ' || coalesce(comment_text, 'None')
           || '. Category: ' || coalesce(category, 'None') AS text
    FROM comments WHERE embedding_needed IS NULL OR embedding_needed
    UNION ALL
    SELECT 'ratings', 'Question: ' || coalesce(question_text, 'None') || '. Category: ' || coalesce(category, 'None')
           || '. Score: ' || coalesce(CAST(course_mean AS VARCHAR), 'None') || '/5.0'
    FROM ratings WHERE embedding_needed IS NULL OR embedding_needed
    UNION ALL
    SELECT 'instructors', 'Instructor: ' || coalesce(i.name, 'None') || '. Teaches courses: ' || coalesce(a.courses, 'None')
    FROM instructors i LEFT JOIN iagg a ON a.instructor_id = i.id WHERE i.embedding_needed IS NULL OR i.embedding_needed
    UNION ALL
    SELECT 'courses', 'Course code: ' || coalesce(c.course_id, 'None') || ' Course name: ' || coalesce(c.course_name, 'None')
       || '. Subject: ' || coalesce(c.subject, 'None') || '. Section: ' || coalesce(c.catalog_section, 'None')
       || '. Term: ' || coalesce(c.semester, 'None') || ' ' || coalesce(CAST(c.year AS VARCHAR), 'None')
       || '. Enrollment: ' || coalesce(CAST(c.enrollment AS VARCHAR), 'None') || ' students, '
       || coalesce(CAST(c.responses AS VARCHAR), 'None') || ' responses. Instructors: ' || coalesce(nullif(a.instructors, ''), 'None')
    FROM courses c LEFT JOIN cagg a ON a.cid = c.id WHERE c.embedding_needed IS NULL OR c.embedding_needed
), per_text AS (SELECT entity, text, count(*) AS n FROM texts GROUP BY entity, text),
per_entity AS (
    SELECT entity, sum(n) AS pending_rows, count(*) AS distinct_texts, sum(length(text)) AS distinct_chars, max(length(text)) AS max_chars
    FROM per_text GROUP BY entity
), names AS (SELECT * FROM (VALUES ('comments'), ('ratings'), ('instructors'), ('courses')) t(entity))
SELECT n.entity, CAST(coalesce(p.pending_rows, 0) AS BIGINT) AS pending_rows, CAST(coalesce(p.distinct_texts, 0) AS BIGINT) AS distinct_texts,
       CAST(coalesce(p.distinct_chars, 0) AS BIGINT) AS distinct_chars, CAST(coalesce(p.max_chars, 0) AS BIGINT) AS max_chars
FROM names n LEFT JOIN per_entity p ON p.entity = n.entity
