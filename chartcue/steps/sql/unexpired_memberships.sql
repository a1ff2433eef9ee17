SELECT * FROM user_groups WHERE coalesce(expires_at > TIMESTAMP '2024-01-16 06:00:00', true)
