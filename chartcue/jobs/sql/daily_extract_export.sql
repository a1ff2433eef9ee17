WITH runs AS (SELECT * FROM {scheduled_runs} WHERE window_start >= DATE '2024-01-14')
SELECT 'activity' AS result_set, window_start::DATE AS report_date,
       * EXCLUDE (run_time, window_start, window_end, history_at)
FROM {run_activity}
UNION ALL BY NAME
SELECT 'report' AS result_set, window_start::DATE AS report_date, * FROM {run_report}
