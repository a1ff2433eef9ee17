WITH runs AS {pinned_run}
SELECT note_id, attestation_id, if(attestation_id IS NULL, 'No', 'Yes') AS attestation_present
FROM notes
LEFT JOIN {run_attestations} USING (note_id)
