SELECT attending_id, date_trunc('month', cosigned_at)::DATE AS signed_month,
       count(*) AS note_count, count(a.note_id) AS attested_count,
       count(a.note_id) / count(*) AS attested_share
FROM {resident_notes} n
JOIN {cosignatures} USING (note_id)
LEFT JOIN (SELECT DISTINCT note_id FROM {live_attestations}) a ON a.note_id = n.note_id
GROUP BY ALL
