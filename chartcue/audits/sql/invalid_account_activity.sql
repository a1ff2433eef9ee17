WITH judged AS (
    SELECT DISTINCT h.*,
           CASE WHEN p.provider_id IS NULL THEN 'unknown'
                WHEN (p.active = 1 AND p.account_active = 1) IS NOT TRUE THEN 'inactive'
                WHEN h.history_at >= p.account_expires_at THEN 'expired'
           END AS reason
    FROM note_history h
    LEFT JOIN providers p ON p.provider_id = h.user_id
)
SELECT user_id, reason, count(*) AS change_count,
       count(*) FILTER (signature_status = 4) AS signature_count,
       min(history_at) AS first_at, max(history_at) AS last_at
FROM judged
WHERE user_id IS NOT NULL AND reason IS NOT NULL
GROUP BY ALL
