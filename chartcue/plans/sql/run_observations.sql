SELECT r.run_time, o.*, i.item_name
FROM observations o
JOIN notes USING (note_id, patient_id, chart_id)
JOIN observation_items i USING (item_id)
JOIN (SELECT DISTINCT run_time FROM runs) r ON o.recorded_at > r.run_time - INTERVAL 365 DAY
WHERE o.is_canceled = 0
