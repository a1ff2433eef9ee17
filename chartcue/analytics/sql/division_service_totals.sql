WITH described AS (
    SELECT division, lower(rtrim(service, ' ')) AS service, visit_id, patient_id
    FROM {eligible_notes}
    JOIN {note_service} USING (note_id)
    LEFT JOIN {provider_division} ON provider_id = author_id
)
SELECT ['both', 'division', 'service', 'all'][grouping(division, service) + 1] AS total_level,
       division, service, count(*) AS note_count, count(DISTINCT visit_id) AS visit_count,
       count(DISTINCT patient_id) AS patient_count
FROM described
GROUP BY CUBE (division, service)
HAVING count(*) > 0
