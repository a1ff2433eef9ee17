WITH runs AS {pinned_run}
SELECT * EXCLUDE (run_time, to_be_signed) FROM {run_eligible_notes}
