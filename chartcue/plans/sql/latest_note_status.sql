WITH runs AS {pinned_run}
SELECT * EXCLUDE (run_time, window_start, window_end) FROM {run_latest_changes}
