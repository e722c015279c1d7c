-- Similarity of each course's vector to the mean of its comments' usable vectors.
WITH usable_c AS (
    SELECT c.course_ref AS course_id, ce.comment_id, ce.embedding::DOUBLE[] AS v
    FROM comment_embeddings ce JOIN comments c ON c.id = ce.comment_id
    WHERE ce.embedding IS NOT NULL AND len(ce.embedding) = 384
      AND len(list_filter(ce.embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
      AND len(list_filter(ce.embedding, lambda x: x <> 0)) > 0
), e AS (SELECT course_id, comment_id, unnest(v) AS x, generate_subscripts(v, 1) AS pos FROM usable_c),
m AS (SELECT course_id, pos, avg(x) AS mx, count(*) AS n FROM e GROUP BY course_id, pos),
mean AS (SELECT course_id, max(n) AS n, list(mx ORDER BY pos) AS mv FROM m GROUP BY course_id),
cv AS (
    SELECT v.course_id, v.embedding::DOUBLE[] AS cv FROM course_embeddings v JOIN courses k ON k.id = v.course_id
    WHERE v.embedding IS NOT NULL AND len(v.embedding) = 384
      AND len(list_filter(v.embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
      AND len(list_filter(v.embedding, lambda x: x <> 0)) > 0
)
SELECT cv.course_id, CAST(mean.n AS BIGINT) AS comments_used, CASE WHEN list_dot_product(cv.cv, cv.cv) = 0 OR list_dot_product(mean.mv, mean.mv) = 0 THEN NULL
                ELSE list_dot_product(cv.cv, mean.mv) / sqrt(list_dot_product(cv.cv, cv.cv) * list_dot_product(mean.mv, mean.mv)) END AS similarity
FROM cv JOIN mean ON mean.course_id = cv.course_id
