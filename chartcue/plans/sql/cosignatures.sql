SELECT note_id, user_id AS attending_id, created_at AS cosigned_at
FROM {attending_signatures}
WHERE created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY created_at, user_id) = 1
