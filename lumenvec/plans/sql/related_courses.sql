-- For every embedded course, the three other courses with the most similar vectors.
WITH cand AS (SELECT v.course_id AS id, v.embedding::DOUBLE[] AS v FROM course_embeddings v JOIN courses c ON c.id = v.course_id),
scored AS (SELECT a.id AS course_key, b.id AS neighbor_key, CASE WHEN list_dot_product(a.v, a.v) = 0 OR list_dot_product(b.v, b.v) = 0 THEN NULL
                ELSE list_dot_product(a.v, b.v) / sqrt(list_dot_product(a.v, a.v) * list_dot_product(b.v, b.v)) END AS similarity
           FROM cand a JOIN cand b ON a.id <> b.id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY course_key ORDER BY similarity DESC NULLS LAST, neighbor_key) AS rank FROM scored)
SELECT course_key, CAST(rank AS INTEGER) AS rank, neighbor_key, similarity FROM ranked WHERE rank <= 3
