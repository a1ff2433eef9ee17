WITH marked AS (
    SELECT *, history_at > lag(history_at) OVER in_order + INTERVAL 2 HOUR AS opens
    FROM note_history
    WHERE history_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY note_id ORDER BY history_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY note_id ORDER BY history_at) AS burst
    FROM marked
)
SELECT note_id, min(history_at) AS started_at, max(history_at) AS ended_at,
       count(*) AS change_count
FROM numbered
GROUP BY note_id, burst
