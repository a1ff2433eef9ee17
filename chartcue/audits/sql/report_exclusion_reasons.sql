WITH changed AS (
    SELECT note_id, count(*) AS change_count,
           count(*) FILTER (h.patient_id = n.patient_id AND h.archive_type = n.archive_type)
               AS matching,
           count(created_at)
               FILTER (h.patient_id = n.patient_id AND h.archive_type = n.archive_type) AS written
    FROM note_history h
    LEFT JOIN notes n USING (note_id)
    WHERE history_at BETWEEN TIMESTAMP '2024-01-15 00:00:00' AND TIMESTAMP '2024-01-15 23:59:59'
    GROUP BY ALL
)
SELECT c.note_id, change_count,
       CASE WHEN n.note_id IS NULL THEN 'unknown_note'
            WHEN (is_canceled = 0) IS NOT TRUE THEN 'cancelled'
            WHEN (entry_type IN (1, 4)) IS NOT TRUE THEN 'entry_type'
            WHEN (authored_at > TIMESTAMP '2023-01-16 06:00:00') IS NOT TRUE THEN 'too_old'
            WHEN (template_id IN (SELECT template_id FROM note_templates)) IS NOT TRUE
                THEN 'no_template'
            WHEN n.note_id NOT IN (SELECT note_id FROM {eligible_notes}) THEN 'visit'
            WHEN (author_id IN (SELECT provider_id FROM {provider_roster})) IS NOT TRUE
                THEN 'author'
            WHEN matching = 0 THEN 'history_keys'
            WHEN written = 0 THEN 'no_signed_time'
            ELSE 'reported'
       END AS reason
FROM changed c
LEFT JOIN notes n ON n.note_id = c.note_id
