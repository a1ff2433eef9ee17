WITH days AS (
    SELECT visit_id, service_at_utc::DATE AS day,
           lag(service_at_utc::DATE) OVER (PARTITION BY visit_id ORDER BY service_at_utc) AS before
    FROM {codable_notes}
    WHERE visit_id IS NOT NULL AND service_at_utc IS NOT NULL
)
SELECT visit_id, before + 1 AS gap_start, day - 1 AS gap_end, (day - before - 1)::INT AS gap_days
FROM days
WHERE day - before > 1
