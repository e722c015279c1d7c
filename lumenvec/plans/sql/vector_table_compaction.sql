-- Stored comment vectors with the newest change of each key, and which key ranges changed.
WITH newest AS (
    SELECT comment_id, embedding, created_at FROM comment_vector_changes
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY change_id DESC) = 1
), merged AS (
    SELECT * FROM newest
    UNION ALL SELECT comment_id, embedding, created_at FROM comment_embeddings
    WHERE comment_id NOT IN (SELECT comment_id FROM newest)
), ranged AS (
    SELECT *, CAST(floor(comment_id / 4096.0) * 4096 AS BIGINT) AS range_start FROM merged
)
SELECT *, range_start IN (SELECT CAST(floor(comment_id / 4096.0) * 4096 AS BIGINT) FROM newest) AS rewritten FROM ranged
