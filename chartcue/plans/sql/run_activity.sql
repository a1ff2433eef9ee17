WITH roster AS {run_roster}
SELECT r.run_time, r.window_start, r.window_end,
       n.note_id, n.visit_number, n.mrn, n.patient_name, n.authored_at, h.created_at AS signed_at,
       n.service_at, n.note_type, n.note_name, n.template_id,
       author.id_code AS author_code,
       author.display_name AS author_name,
       coalesce(editor.id_code, author.id_code) AS attending_code,
       coalesce(editor.display_name, author.display_name) AS attending_name,
       if(lower(rtrim(author.occupation, ' ')) = 'resident', 'Yes', 'No') AS resident_involvement,
       if(r.finalized_only, 'Finalized', h.status_label) AS status_label,
       if(lower(rtrim(editor.division, ' ')) = 'no division', author.division, editor.division)
           AS division,
       n.patient_id, n.chart_id, n.visit_id, n.author_id, h.history_at
FROM runs r
JOIN {labelled_history} h ON h.history_at BETWEEN r.window_start AND r.window_end
JOIN {run_eligible_notes} n USING (run_time, note_id, patient_id, archive_type)
JOIN roster author ON author.run_time = r.run_time AND author.provider_id = n.author_id
LEFT JOIN (SELECT * FROM roster WHERE lower(rtrim(occupation, ' ')) = 'attending') editor
  ON editor.run_time = r.run_time AND editor.provider_id = h.user_id
WHERE (NOT r.as_delivered OR coalesce(h.created_at <= r.run_time, true))
  AND (NOT r.finalized_only
       OR (n.to_be_signed = 0 AND h.signature_status = 4 AND h.status_code IN (2, 3, 6, 7)))
