SELECT DISTINCT *
FROM note_history
SEMI JOIN (
    SELECT note_id, max(created_at) AS created_at FROM note_history GROUP BY note_id, user_id
) USING (note_id, created_at)
