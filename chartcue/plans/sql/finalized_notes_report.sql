WITH runs AS (SELECT * REPLACE (true AS finalized_only) FROM {pinned_run})
SELECT * FROM {run_report}
