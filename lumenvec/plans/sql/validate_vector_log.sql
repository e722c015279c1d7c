-- Distinct log rows that cannot be stored, with the first reason.
WITH d AS (SELECT DISTINCT * FROM comment_vector_log), r AS (
    SELECT comment_id, batch_id, attempt, CAST(encoded_at AS TIMESTAMP) AS encoded_at,
           CASE WHEN error IS NOT NULL THEN 'failed'
                WHEN embedding IS NULL THEN 'null_vector'
                WHEN len(embedding) <> 384 THEN 'wrong_length'
                WHEN len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'non_finite' END AS reason
    FROM d
)
SELECT * FROM r WHERE reason IS NOT NULL
