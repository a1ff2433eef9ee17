SELECT note_id, final_at, count(*) AS change_count, count(DISTINCT user_id) AS user_count,
       max(created_at) AS last_change_at,
       count(*) FILTER (status_code IN (1, 5, 9)) > 0 AS reopened,
       count(*) FILTER (status_code = 8) > 0 AS cancelled
FROM (SELECT DISTINCT * FROM note_history)
JOIN {final_times} USING (note_id)
WHERE created_at > final_at
GROUP BY ALL
