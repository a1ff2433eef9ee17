WITH changes AS {numbered_status_changes}
SELECT a.status_code AS from_status, b.status_code AS to_status, count(*) AS step_count,
       count(DISTINCT a.note_id) AS note_count,
       avg(epoch_us(b.created_at) - epoch_us(a.created_at)) / 1e6 AS mean_seconds
FROM changes a
JOIN changes b ON b.note_id = a.note_id AND b.place = a.place + 1
GROUP BY ALL
