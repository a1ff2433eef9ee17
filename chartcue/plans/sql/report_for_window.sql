WITH runs AS (
    SELECT * REPLACE (TIMESTAMP '2023-12-01 00:00:00' AS window_start,
                      TIMESTAMP '2024-01-14 17:59:59.997' AS window_end)
    FROM {pinned_run}
)
SELECT * FROM {run_report}
