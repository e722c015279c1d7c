-- For every embedded rating, the three most similar comments about the same course.
WITH cv AS (
    SELECT comment_id, embedding::DOUBLE[] AS v FROM comment_embeddings
    WHERE len(embedding) = 384 AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), rv AS (
    SELECT rating_id, embedding::DOUBLE[] AS v FROM rating_embeddings
    WHERE len(embedding) = 384 AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), pairs AS (
    SELECT r.id AS rating_id, r.course_ref, r.question_text, r.course_mean, c.id AS comment_id, c.comment_text,
           list_dot_product(rv.v, cv.v) / sqrt(list_dot_product(rv.v, rv.v) * list_dot_product(cv.v, cv.v)) AS similarity
    FROM ratings r JOIN rv ON rv.rating_id = r.id
    JOIN comments c ON c.course_ref = r.course_ref JOIN cv ON cv.comment_id = c.id
    WHERE regexp_matches(c.comment_text, '[^\s\pZ]')
)
SELECT rating_id, CAST(row_number() OVER (PARTITION BY rating_id ORDER BY similarity DESC, comment_id) AS INTEGER) AS rank,
       course_ref, question_text, course_mean, comment_id, comment_text, similarity
FROM pairs QUALIFY rank <= 3
