WITH runs AS (
    SELECT r.* REPLACE (day AS window_start, day + INTERVAL 86399 SECOND AS window_end)
    FROM {pinned_run} r, (SELECT DISTINCT history_at::DATE::TIMESTAMP AS day FROM note_history)
)
SELECT window_start::DATE AS report_date, * FROM {run_report}
