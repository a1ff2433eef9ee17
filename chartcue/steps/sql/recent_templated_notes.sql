SELECT note_id, template_id, category_id, authored_at
FROM {notes_in_lookback}
JOIN note_templates USING (template_id)
WHERE is_canceled = 0
