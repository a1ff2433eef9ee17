SELECT note_id, visit_id,
       first_value(note_id) OVER (same_service ORDER BY authored_at NULLS LAST, note_id)
           AS original_note_id,
       count(*) OVER same_service AS group_size
FROM {codable_notes}
WHERE visit_id IS NOT NULL AND author_id IS NOT NULL AND template_id IS NOT NULL
  AND service_at_utc IS NOT NULL
WINDOW same_service AS (PARTITION BY visit_id, author_id, template_id, service_at_utc)
QUALIFY note_id <> original_note_id
