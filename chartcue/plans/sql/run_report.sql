SELECT l.* EXCLUDE (run_time, window_start, window_end, division,
                    patient_id, chart_id, visit_id, author_id),
       if(a.attestation_id IS NULL, 'No', 'Yes') AS attestation_present,
       s.service, l.window_start, l.window_end, l.division
FROM {run_latest_changes} l
LEFT JOIN {run_attestations} a USING (run_time, note_id)
LEFT JOIN (
    SELECT run_time, note_id, min(service) AS service FROM {run_service_candidates} GROUP BY ALL
) s USING (run_time, note_id)
