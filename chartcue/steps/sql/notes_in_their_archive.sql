SELECT note_id, visit_id, n.archive_type, visit_number
FROM notes n
JOIN visits v USING (visit_id, patient_id, chart_id)
WHERE n.archive_type = if(v.archive_type = 99, 0, v.archive_type)
