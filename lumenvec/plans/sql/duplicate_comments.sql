-- Comments submitted more than once: same question and comment text, byte for byte.
SELECT min(id) AS first_id, question_text, comment_text, CAST(count(*) AS BIGINT) AS n,
       list(id ORDER BY id) AS ids
FROM comments
WHERE comment_text IS NOT NULL
GROUP BY question_text, comment_text
HAVING count(*) >= 2
