-- The sentence of each pending comment; a NULL field prints as None.
SELECT id,
       'Question: ' || coalesce(question_text, 'None') || '. Comment: ' || coalesce(comment_text, 'None')
       || '. Category: ' || coalesce(category, 'None') AS text
FROM comments
WHERE embedding_needed IS NULL OR embedding_needed
