WITH signatures AS (
    SELECT DISTINCT user_id, note_id, history_at
    FROM note_history
    WHERE signature_status = 4 AND user_id IS NOT NULL AND history_at IS NOT NULL
), loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(history_at)
        RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW
    ) AS recent
    FROM signatures
)
SELECT user_id, count(*) AS signature_count, max(recent) AS peak_count,
       first(history_at ORDER BY recent DESC, history_at) AS peak_at
FROM loads
GROUP BY ALL
