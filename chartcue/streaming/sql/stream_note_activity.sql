WITH runs AS (
    SELECT * REPLACE (TIMESTAMP '-infinity' AS window_start, TIMESTAMP 'infinity' AS window_end)
    FROM {pinned_run}
)
SELECT * EXCLUDE (run_time, window_start, window_end) FROM {run_activity}
