SELECT run_time, note_id, min(observation_id) AS attestation_id
FROM {run_observations}
WHERE starts_with(lower(item_name), 'attestation statement')
GROUP BY ALL
