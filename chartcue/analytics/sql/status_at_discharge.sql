SELECT n.note_id, visit_id, v.discharged_at, h.status_code, h.created_at AS signed_at
FROM {codable_notes} n
JOIN visits v USING (visit_id)
LEFT JOIN note_history h ON h.note_id = n.note_id AND h.created_at <= v.discharged_at
WHERE v.discharged_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY n.note_id
    ORDER BY h.created_at DESC, h.history_at DESC NULLS LAST, h.status_code DESC NULLS LAST
) = 1
