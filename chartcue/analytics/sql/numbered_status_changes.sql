SELECT *, row_number() OVER (
    PARTITION BY note_id ORDER BY created_at, history_at NULLS FIRST, status_code NULLS FIRST
) AS place
FROM (
    SELECT DISTINCT note_id, created_at, history_at, status_code
    FROM note_history
    WHERE created_at IS NOT NULL
)
