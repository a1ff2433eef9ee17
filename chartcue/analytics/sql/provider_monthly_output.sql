WITH monthly AS (
    SELECT author_id, date_trunc('month', authored_at)::DATE AS note_month, division,
           count(*) AS note_count, count(DISTINCT patient_id) AS patient_count
    FROM {codable_notes}
    JOIN {provider_division} ON provider_id = author_id
    WHERE authored_at IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       m.note_count - coalesce(earlier.note_count, 0) AS note_change,
       rank() OVER (PARTITION BY m.division, m.note_month ORDER BY m.note_count DESC)::INT
           AS division_rank
FROM monthly m
LEFT JOIN monthly earlier
  ON earlier.author_id = m.author_id AND earlier.note_month + INTERVAL 1 MONTH = m.note_month
