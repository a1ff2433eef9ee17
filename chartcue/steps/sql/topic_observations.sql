SELECT o.*
FROM observations o
JOIN observation_items USING (item_id)
WHERE lower(rtrim(item_name, ' ')) = 'service topic'
