SELECT visit_id, note_id, patient_id, author_id, template_id, note_name, authored_at, service_at_utc
FROM notes
WHERE is_canceled = 0 AND visit_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY visit_id ORDER BY authored_at DESC NULLS LAST, note_id DESC
) = 1
