-- Comments whose logged attempts all failed or gave unusable vectors.
WITH d AS (
    SELECT DISTINCT * FROM comment_vector_log
), g AS (
    SELECT *, error IS NULL AND embedding IS NOT NULL AND len(embedding) = 384
              AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0 AS good
    FROM d
), last AS (
    SELECT comment_id, error, encoded_at,
           row_number() OVER (PARTITION BY comment_id ORDER BY encoded_at DESC, attempt DESC, batch_id DESC, error DESC NULLS LAST) AS rn
    FROM g
)
SELECT g.comment_id, CAST(count(*) AS BIGINT) AS failed_rows,
       coalesce(any_value(l.error), 'invalid vector') AS last_error,
       CAST(any_value(l.encoded_at) AS TIMESTAMP) AS last_at, max(g.attempt) AS max_attempt
FROM g JOIN last l ON l.comment_id = g.comment_id AND l.rn = 1
GROUP BY g.comment_id
HAVING NOT bool_or(g.good)
