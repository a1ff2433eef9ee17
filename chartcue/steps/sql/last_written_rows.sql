SELECT * FROM note_history SEMI JOIN {last_written_times} USING (note_id, created_at)
