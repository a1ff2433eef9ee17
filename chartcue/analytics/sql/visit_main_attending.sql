SELECT visit_id, user_id AS attending_id, count(DISTINCT note_id) AS signed_notes,
       count(*) OVER (PARTITION BY visit_id) AS attending_count
FROM {codable_notes}
JOIN {attending_signatures} USING (note_id)
WHERE visit_id IS NOT NULL
GROUP BY visit_id, user_id
QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY signed_notes DESC, user_id) = 1
