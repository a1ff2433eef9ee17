SELECT note_id, history_at, history_at::DATE::TIMESTAMP AS day_start FROM note_history
