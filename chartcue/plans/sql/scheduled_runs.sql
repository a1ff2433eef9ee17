-- The scheduled runs for the thirty days up to the pinned run.
SELECT day + INTERVAL 30 HOUR AS run_time,
       day + INTERVAL 6 HOUR AS account_cutoff,
       day AS window_start,
       day + INTERVAL 86399 SECOND AS window_end,
       false AS finalized_only,
       false AS as_delivered
FROM generate_series(TIMESTAMP '2023-12-17', TIMESTAMP '2024-01-15', INTERVAL 1 DAY) days(day)
