SELECT provider_id, coalesce(min(description), 'No Division') AS description
FROM providers
LEFT JOIN user_groups ON user_id = provider_id
LEFT JOIN signature_groups USING (group_id)
GROUP BY ALL
