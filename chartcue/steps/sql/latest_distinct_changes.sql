SELECT DISTINCT * FROM note_history QUALIFY created_at = max(created_at) OVER (PARTITION BY note_id)
