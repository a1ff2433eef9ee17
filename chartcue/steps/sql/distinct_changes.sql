SELECT DISTINCT * FROM note_history
