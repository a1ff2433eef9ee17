WITH runs AS {pinned_run}
SELECT *
FROM {run_report}
ORDER BY lower(rtrim(patient_name, ' ')) NULLS FIRST, lower(rtrim(note_type, ' ')) NULLS FIRST,
         service_at NULLS FIRST, note_id
