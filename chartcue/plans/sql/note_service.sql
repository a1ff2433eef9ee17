WITH runs AS {pinned_run}
SELECT note_id, min(service) AS service
FROM notes
LEFT JOIN {run_service_candidates} USING (note_id)
GROUP BY ALL
