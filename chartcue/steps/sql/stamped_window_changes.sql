SELECT *, TIMESTAMP '2024-01-15 00:00:00' AS window_start,
       TIMESTAMP '2024-01-15 23:59:59' AS window_end
FROM {window_changes}
