SELECT r.run_time, n.to_be_signed, n.note_id, patient_id, chart_id, visit_id, n.archive_type,
       n.author_id, template_id, v.visit_number, v.mrn, v.patient_name, n.authored_at,
       n.service_at_utc AS service_at,
       coalesce(c.sub_category, c.master_category, n.note_name) AS note_type,
       n.note_name
FROM notes n
JOIN visits v USING (visit_id, patient_id, chart_id)
JOIN note_templates t USING (template_id)
LEFT JOIN (SELECT * FROM review_categories WHERE active = 1) c USING (category_id)
JOIN (SELECT DISTINCT run_time, run_time - INTERVAL 365 DAY AS oldest FROM runs) r
  ON n.authored_at > r.oldest
WHERE n.is_canceled = 0 AND n.entry_type IN (1, 4)
  AND n.archive_type = if(v.archive_type = 99, 0, v.archive_type)
  AND (lower(rtrim(v.visit_status, ' ')) = 'adm'
       OR greatest(v.discharged_at, v.closed_at) > r.oldest)
