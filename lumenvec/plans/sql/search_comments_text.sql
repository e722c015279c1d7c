-- Top 3 comments for the query 'The lectures were too fast and hard to follow' with the token-hashing encoder.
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
cand AS (SELECT v.comment_id AS item_id, v.embedding::DOUBLE[] AS v FROM comment_embeddings v JOIN comments e ON e.id = v.comment_id),
scored AS (SELECT item_id, CASE WHEN list_dot_product(v, v) = 0 OR list_dot_product(q, q) = 0 THEN NULL
                ELSE list_dot_product(v, q) / sqrt(list_dot_product(v, v) * list_dot_product(q, q)) END AS similarity FROM cand, q),
ranked AS (SELECT item_id, similarity, row_number() OVER (ORDER BY similarity DESC NULLS LAST, item_id) AS rank FROM scored)
SELECT CAST(r.rank AS INTEGER) AS rank, e.id, e.course_ref, e.comment_text, e.category, r.similarity
FROM ranked r JOIN comments e ON e.id = r.item_id WHERE r.rank <= 3
