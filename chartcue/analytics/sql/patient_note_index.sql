SELECT note_id,
       row_number() OVER (
           ORDER BY lower(rtrim(patient_name, ' ')) NULLS FIRST,
                    lower(rtrim(note_type, ' ')) NULLS FIRST, service_at NULLS FIRST, note_id
       ) AS line_no,
       patient_name, note_type, service_at
FROM {eligible_notes}
