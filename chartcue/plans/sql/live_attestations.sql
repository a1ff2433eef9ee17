SELECT o.*
FROM observations o
JOIN observation_items USING (item_id)
WHERE o.is_canceled = 0 AND starts_with(lower(item_name), 'attestation statement')
