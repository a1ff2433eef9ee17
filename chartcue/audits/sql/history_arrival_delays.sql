WITH delays AS (
    SELECT CASE WHEN history_at::TIME <= TIME '23:59:59' THEN greatest(
               (created_at - INTERVAL 6 HOUR - INTERVAL 1 MICROSECOND)::DATE - history_at::DATE, 0
           )::INT END AS runs_missed,
           count(*) AS change_count
    FROM note_history
    WHERE history_at IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(if(runs_missed IS NULL, 0, change_count)) OVER (ORDER BY runs_missed NULLS LAST)
           / sum(change_count) OVER () AS share_caught
FROM delays
