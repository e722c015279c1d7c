-- Top k items of the requested entity for every stored search request.
WITH texts AS (SELECT request_id AS id, query_text AS text FROM search_requests), toks AS (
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
q AS (SELECT r.request_id, r.entity, r.k, v.embedding::DOUBLE[] AS q FROM search_requests r JOIN vec v ON v.id = r.request_id),
cand AS (
    SELECT 'comments' AS entity, v.comment_id AS item_id, v.embedding::DOUBLE[] AS v
    FROM comment_embeddings v JOIN comments e ON e.id = v.comment_id
    UNION ALL SELECT 'ratings', v.rating_id, v.embedding::DOUBLE[] FROM rating_embeddings v JOIN ratings e ON e.id = v.rating_id
    UNION ALL SELECT 'instructors', v.instructor_id, v.embedding::DOUBLE[] FROM instructor_embeddings v JOIN instructors e ON e.id = v.instructor_id
    UNION ALL SELECT 'courses', v.course_id, v.embedding::DOUBLE[] FROM course_embeddings v JOIN courses e ON e.id = v.course_id
),
scored AS (SELECT q.request_id, q.k, c.entity, c.item_id, CASE WHEN list_dot_product(c.v, c.v) = 0 OR list_dot_product(q.q, q.q) = 0 THEN NULL
                ELSE list_dot_product(c.v, q.q) / sqrt(list_dot_product(c.v, c.v) * list_dot_product(q.q, q.q)) END AS similarity
           FROM q JOIN cand c ON c.entity = q.entity),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC NULLS LAST, item_id) AS rank FROM scored)
SELECT request_id, CAST(rank AS INTEGER) AS rank, entity, item_id, similarity FROM ranked WHERE rank <= k
