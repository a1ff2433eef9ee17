SELECT h.*, author_id, note_name
FROM {window_changes} h
JOIN notes USING (note_id, patient_id, archive_type)
