-- Per course, the element-wise mean of its comments' storable vectors.
WITH v AS (
    SELECT c.course_ref AS course_id, ce.comment_id, ce.embedding::DOUBLE[] AS v
    FROM comment_embeddings ce JOIN comments c ON c.id = ce.comment_id JOIN courses k ON k.id = c.course_ref
    WHERE ce.embedding IS NOT NULL AND len(ce.embedding) = 384
      AND len(list_filter(ce.embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
), e AS (SELECT course_id, comment_id, unnest(v) AS x, generate_subscripts(v, 1) AS pos FROM v),
m AS (SELECT course_id, pos, avg(x) AS mx, count(*) AS n FROM e GROUP BY course_id, pos)
SELECT course_id, CAST(max(n) AS BIGINT) AS comments_used, list(mx ORDER BY pos) AS centroid FROM m GROUP BY course_id
