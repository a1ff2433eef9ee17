SELECT note_id, created_at, TIMESTAMP '2024-01-16 06:00:00' AS run_time,
       created_at <= run_time AS already_written
FROM note_history
