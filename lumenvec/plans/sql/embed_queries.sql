-- Token-hashing vectors (384 values) of the stored search requests' texts, as given.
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
)
SELECT id AS request_id, embedding FROM vec
