WITH served AS (
    SELECT visit_id, note_id, authored_at, lower(rtrim(service, ' ')) AS service
    FROM {codable_notes}
    JOIN {note_service} USING (note_id)
    WHERE visit_id IS NOT NULL AND authored_at IS NOT NULL AND rtrim(service, ' ') <> ''
), marked AS (
    SELECT *, service IS DISTINCT FROM lag(service) OVER in_order AS opens
    FROM served
    WINDOW in_order AS (PARTITION BY visit_id ORDER BY authored_at, note_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY visit_id ORDER BY authored_at, note_id) AS episode
    FROM marked
)
SELECT visit_id, episode::INT AS episode_no, service, min(authored_at) AS first_at,
       max(authored_at) AS last_at, count(*) AS note_count
FROM numbered
GROUP BY ALL
