SELECT note_id, status_label, created_at AS signed_at,
       bool_or(signature_status IS NOT DISTINCT FROM 4) AS signed_in_full
FROM (
    SELECT * FROM {labelled_history}
    QUALIFY created_at = max(created_at) OVER (PARTITION BY note_id)
)
GROUP BY ALL
