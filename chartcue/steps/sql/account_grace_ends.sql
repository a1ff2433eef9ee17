SELECT provider_id, account_expires_at, account_expires_at + INTERVAL 1 DAY AS grace_ends_at
FROM providers
