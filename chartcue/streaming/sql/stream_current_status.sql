SELECT note_id, created_at AS signed_at, status_code, signature_status, user_id,
       count(*) OVER (PARTITION BY note_id) AS change_count
FROM note_history
WHERE created_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY note_id
    ORDER BY created_at DESC, history_at DESC NULLS LAST, status_code DESC NULLS LAST,
             signature_status DESC NULLS LAST, user_id DESC NULLS LAST
) = 1
