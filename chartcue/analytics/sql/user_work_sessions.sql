WITH marked AS (
    SELECT *, history_at > lag(history_at) OVER in_order + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM note_history)
    WHERE user_id IS NOT NULL AND history_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY history_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY history_at) AS sitting
    FROM marked
)
SELECT user_id, min(history_at) AS started_at, max(history_at) AS ended_at,
       count(*) AS change_count, count(DISTINCT note_id) AS note_count,
       count(*) FILTER (signature_status = 4) AS signature_count
FROM numbered
GROUP BY user_id, sitting
