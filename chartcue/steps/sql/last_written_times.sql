SELECT note_id, patient_id, archive_type, max(created_at) AS created_at
FROM note_history
GROUP BY ALL
