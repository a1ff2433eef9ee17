SELECT note_id,
       authored_at::DATE::TIMESTAMP AS authored_day,
       (DATE '2024-01-16' - authored_at::DATE)::INT AS age_days,
       (authored_at::DATE - service_at_utc::DATE)::INT AS service_lag_days,
       authored_at + INTERVAL 365 DAY AS leaves_lookback_at
FROM notes
