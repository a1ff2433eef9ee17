WITH runs AS (SELECT * FROM {scheduled_runs} WHERE window_start >= DATE '2024-01-12')
SELECT window_start::DATE AS report_date, *
FROM {run_report}
QUALIFY window_start = max(window_start) OVER (PARTITION BY note_id)
