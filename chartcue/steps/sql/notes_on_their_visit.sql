SELECT note_id, visit_id, patient_id, chart_id, visit_number
FROM notes
JOIN visits USING (visit_id, patient_id, chart_id)
