-- The lowest-keyed stored comment vector that has a comment.
SELECT c.id, c.question_text, c.comment_text, c.category, v.embedding
FROM comment_embeddings v JOIN comments c ON c.id = v.comment_id
ORDER BY c.id LIMIT 1
