SELECT note_id, user_id, history_at, created_at, status_code,
       CASE WHEN history_at IS NULL THEN 'no_time'
            WHEN history_at::TIME > TIME '23:59:59' THEN 'last_second'
            WHEN created_at > history_at::DATE + INTERVAL 30 HOUR THEN 'late'
       END AS reason
FROM note_history
WHERE reason IS NOT NULL
