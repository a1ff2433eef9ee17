SELECT note_id, patient_id, chart_id, visit_id, template_id, author_id, note_name, authored_at,
       service_at_utc, archive_type, is_canceled, entry_type, to_be_signed
FROM notes
