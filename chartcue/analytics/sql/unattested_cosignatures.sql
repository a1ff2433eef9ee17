SELECT note_id, visit_id, author_id, attending_id, cosigned_at
FROM {resident_notes}
JOIN {cosignatures} USING (note_id)
ANTI JOIN {live_attestations} USING (note_id)
