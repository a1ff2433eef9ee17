WITH latest AS (
    SELECT note_id, signed_at, bool_or(signed_in_full) AS signed
    FROM {current_note_status}
    GROUP BY ALL
)
SELECT note_id, author_id, signed_at, if(signed, 'stale_flag', 'missing_signature') AS mismatch
FROM notes
LEFT JOIN latest USING (note_id)
WHERE is_canceled = 0 AND to_be_signed = coalesce(signed, false)::INT
