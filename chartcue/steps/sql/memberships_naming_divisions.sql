SELECT group_id, user_id, expires_at, description
FROM user_groups
JOIN signature_groups USING (group_id)
WHERE lower(rtrim(description, ' ')) <> 'all physicians'
