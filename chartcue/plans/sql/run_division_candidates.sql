SELECT r.run_time, m.user_id AS provider_id, g.description AS division
FROM user_groups m
JOIN signature_groups g USING (group_id)
JOIN (SELECT DISTINCT run_time FROM runs) r ON coalesce(m.expires_at > r.run_time, true)
WHERE lower(rtrim(g.description, ' ')) <> 'all physicians'
