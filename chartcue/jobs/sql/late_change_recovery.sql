WITH week AS (SELECT * FROM {scheduled_runs} WHERE window_start >= DATE '2024-01-09'),
corrected AS (
    WITH runs AS (SELECT * FROM week) SELECT * FROM {run_report}
), delivered AS (
    WITH runs AS (SELECT * REPLACE (true AS as_delivered) FROM week) SELECT * FROM {run_report}
)
SELECT window_start::DATE AS report_date, 'added' AS correction, *
FROM (SELECT * FROM corrected EXCEPT SELECT * FROM delivered)
UNION ALL
SELECT window_start::DATE, 'removed', *
FROM (SELECT * FROM delivered EXCEPT SELECT * FROM corrected)
