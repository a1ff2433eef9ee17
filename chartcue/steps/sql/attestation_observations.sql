SELECT item_id, o.* EXCLUDE (item_id), item_name
FROM observations o
JOIN observation_items USING (item_id)
WHERE starts_with(lower(item_name), 'attestation statement')
