-- The sentence of each pending rating; the score keeps its two decimals.
SELECT id,
       'Question: ' || coalesce(question_text, 'None') || '. Category: ' || coalesce(category, 'None')
       || '. Score: ' || coalesce(CAST(course_mean AS VARCHAR), 'None') || '/5.0' AS text
FROM ratings
WHERE embedding_needed IS NULL OR embedding_needed
