SELECT *
FROM (
    SELECT visit_id, visit_number, mrn, patient_name, count(DISTINCT note_id) AS reported_notes,
           max(signed_at) AS last_signed_at
    FROM {latest_note_status}
    GROUP BY ALL
)
JOIN {visit_coding_readiness} USING (visit_id)
