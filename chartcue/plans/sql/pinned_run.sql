-- The run that queries default to. Statements named run_* read such rows from the relation `runs`.
SELECT TIMESTAMP '2024-01-16 06:00:00' AS run_time,
       TIMESTAMP '2024-01-15 06:00:00' AS account_cutoff,
       TIMESTAMP '2024-01-15 00:00:00' AS window_start,
       TIMESTAMP '2024-01-15 23:59:59' AS window_end,
       false AS finalized_only,
       false AS as_delivered
