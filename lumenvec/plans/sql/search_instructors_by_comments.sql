-- Instructors ranked by their best comment for 'The lectures were too fast and hard to follow'.
WITH texts AS (SELECT 0 AS id, 'The lectures were too fast and hard to follow' AS text), toks AS (
    SELECT id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS tok FROM texts
), slots AS (
    SELECT id, CAST(CAST('0x' || substr(md5(tok), 1, 8) AS UBIGINT) % 384 AS INTEGER) AS pos,
           CASE WHEN substr(md5(tok), 9, 1) < '8' THEN 1 ELSE -1 END AS sgn
    FROM toks
), agg AS (
    SELECT id, pos, sum(sgn) AS v FROM slots GROUP BY id, pos
), vec AS (
    SELECT t.id, list(CAST(coalesce(a.v, 0) AS FLOAT) ORDER BY r.pos) AS embedding
    FROM texts t CROSS JOIN range(384) r(pos) LEFT JOIN agg a ON a.id = t.id AND a.pos = r.pos
    GROUP BY t.id
),
q AS (SELECT embedding::DOUBLE[] AS q FROM vec),
scored AS (
    SELECT c.id AS comment_id, c.course_ref, CASE WHEN list_dot_product(v.embedding::DOUBLE[], v.embedding::DOUBLE[]) = 0 OR list_dot_product(q.q, q.q) = 0 THEN NULL
                ELSE list_dot_product(v.embedding::DOUBLE[], q.q) / sqrt(list_dot_product(v.embedding::DOUBLE[], v.embedding::DOUBLE[]) * list_dot_product(q.q, q.q)) END AS cos
    FROM comment_embeddings v JOIN comments c ON c.id = v.comment_id, q
),
links AS (SELECT DISTINCT instructor_id, course_id FROM course_instructors),
per AS (
    SELECT l.instructor_id, s.comment_id, s.cos,
           row_number() OVER (PARTITION BY l.instructor_id ORDER BY s.cos DESC, s.comment_id) AS rn
    FROM scored s JOIN links l ON l.course_id = s.course_ref WHERE s.cos IS NOT NULL
),
best AS (SELECT i.id, i.name, p.cos AS score, p.comment_id FROM per p JOIN instructors i ON i.id = p.instructor_id WHERE p.rn = 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY score DESC, id) AS rank FROM best)
SELECT CAST(rank AS INTEGER) AS rank, id, name, score, comment_id FROM ranked WHERE rank <= 3
