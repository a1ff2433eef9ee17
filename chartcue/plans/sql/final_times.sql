SELECT note_id, min(created_at) AS final_at
FROM note_history
WHERE signature_status = 4 AND status_code IN (2, 3, 6, 7) AND created_at IS NOT NULL
GROUP BY ALL
