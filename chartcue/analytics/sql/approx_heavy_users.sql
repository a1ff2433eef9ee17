SELECT user_id, count(*) AS change_estimate, (sum(count(*)) OVER ())::BIGINT AS total_changes
FROM note_history
WHERE user_id IS NOT NULL
GROUP BY user_id
QUALIFY change_estimate * 500 >= total_changes
