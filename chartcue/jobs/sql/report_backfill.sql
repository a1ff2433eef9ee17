WITH runs AS {scheduled_runs}
SELECT window_start::DATE AS report_date, * FROM {run_report}
