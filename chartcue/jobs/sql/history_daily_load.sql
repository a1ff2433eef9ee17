SELECT h.history_at::DATE AS history_date,
       CASE WHEN h.history_at IS NULL THEN 'no_time'
            WHEN n.note_id IS NULL THEN 'unknown_note'
            WHEN n.patient_id <> h.patient_id THEN 'wrong_patient'
            ELSE 'loaded'
       END AS outcome,
       count(*) AS row_count, count(DISTINCT h.note_id) AS note_count
FROM note_history h
LEFT JOIN notes n ON n.note_id = h.note_id
GROUP BY ALL
