SELECT DISTINCT ON (note_id) note_id, recorded_at, observation_id, item_id
FROM observations
WHERE note_id IS NOT NULL
ORDER BY note_id, recorded_at NULLS LAST, observation_id, item_id NULLS LAST
