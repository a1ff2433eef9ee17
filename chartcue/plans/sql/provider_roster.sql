WITH runs AS {pinned_run}
SELECT * EXCLUDE (run_time) FROM {run_roster}
