-- Similarity of each stored comment vector to its newest good logged vector.
WITH good AS (
    SELECT * FROM comment_vector_log
    WHERE error IS NULL AND embedding IS NOT NULL AND len(embedding) = 384
      AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
), pick AS (
    SELECT comment_id, embedding::DOUBLE[] AS v, encoded_at,
           row_number() OVER (PARTITION BY comment_id ORDER BY encoded_at DESC, attempt DESC, batch_id DESC) AS rn
    FROM good
)
SELECT s.comment_id,
       CASE WHEN s.embedding IS NULL OR len(s.embedding) <> 384 THEN NULL
            WHEN list_dot_product(s.embedding::DOUBLE[], s.embedding::DOUBLE[]) = 0 OR list_dot_product(p.v, p.v) = 0 THEN NULL
            ELSE list_dot_product(s.embedding::DOUBLE[], p.v)
                 / sqrt(list_dot_product(s.embedding::DOUBLE[], s.embedding::DOUBLE[]) * list_dot_product(p.v, p.v)) END AS similarity,
       CAST(s.created_at AS TIMESTAMP) AS old_created_at, CAST(p.encoded_at AS TIMESTAMP) AS encoded_at
FROM comment_embeddings s JOIN pick p ON p.comment_id = s.comment_id AND p.rn = 1
