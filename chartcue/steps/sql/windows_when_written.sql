SELECT note_id, created_at, created_at::DATE - INTERVAL 1 DAY AS window_start,
       created_at::DATE - INTERVAL 1 SECOND AS window_end
FROM note_history
