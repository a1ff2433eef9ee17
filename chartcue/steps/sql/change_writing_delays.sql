SELECT note_id, history_at, created_at, (created_at::DATE - history_at::DATE)::INT AS delay_days
FROM note_history
