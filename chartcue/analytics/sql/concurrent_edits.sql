WITH edits AS (SELECT DISTINCT note_id, user_id, history_at FROM note_history)
SELECT a.note_id, a.user_id AS user_a, b.user_id AS user_b, count(*) AS clash_count,
       min(least(a.history_at, b.history_at)) AS first_at
FROM edits a
JOIN edits b ON b.note_id = a.note_id AND a.user_id < b.user_id
WHERE b.history_at BETWEEN a.history_at - INTERVAL 5 MINUTE AND a.history_at + INTERVAL 5 MINUTE
GROUP BY ALL
