SELECT note_id, min(history_at) AS opened_at, min(history_at) + INTERVAL 48 HOUR AS due_at,
       min(history_at) FILTER (
           status_code = 8 OR (signature_status = 4 AND status_code IN (2, 3, 6, 7))
       ) AS resolved_at
FROM note_history
GROUP BY note_id
HAVING due_at < (SELECT max(history_at) FROM note_history)
   AND (resolved_at IS NULL OR resolved_at > due_at)
