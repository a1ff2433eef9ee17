SELECT run_time, note_id, item_value AS service
FROM {run_observations}
JOIN observation_values v USING (observation_doc_id, patient_id)
WHERE lower(rtrim(item_name, ' ')) = 'service topic' AND v.active = 1 AND item_value IS NOT NULL
