-- The three comments most like the probe, cosine in double, NULL for zero vectors.
WITH cand AS (
    SELECT v.comment_id AS id, v.embedding::DOUBLE[] AS v FROM comment_embeddings v JOIN comments c ON c.id = v.comment_id
), probe AS (SELECT id, v FROM cand ORDER BY id LIMIT 1), scored AS (
    SELECT c.id,
           CASE WHEN list_dot_product(c.v, c.v) = 0 OR list_dot_product(p.v, p.v) = 0 THEN NULL
                ELSE list_dot_product(c.v, p.v) / sqrt(list_dot_product(c.v, c.v) * list_dot_product(p.v, p.v)) END AS similarity
    FROM cand c, probe p WHERE c.id <> p.id
), ranked AS (
    SELECT id, similarity, row_number() OVER (ORDER BY similarity DESC NULLS LAST, id) AS rank FROM scored
)
SELECT CAST(r.rank AS INTEGER) AS rank, c.id, c.question_text, c.comment_text, c.category, r.similarity
FROM ranked r JOIN comments c ON c.id = r.id WHERE r.rank <= 3
