SELECT run_time, provider_id, coalesce(min(c.division), 'No Division') AS division
FROM (SELECT DISTINCT run_time, provider_id FROM runs, providers)
LEFT JOIN {run_division_candidates} c USING (run_time, provider_id)
GROUP BY ALL
