-- Pending comment sentences collapsed to distinct texts.
WITH t AS (
    SELECT id,
           'Question: ' || coalesce(question_text, 'None') || '. Comment: ' || coalesce(comment_text, 'None')
           || '. Category: ' || coalesce(category, 'None') AS text
    FROM comments WHERE embedding_needed IS NULL OR embedding_needed
)
SELECT text, CAST(count(*) AS BIGINT) AS n_rows, min(id) AS first_id FROM t GROUP BY text
