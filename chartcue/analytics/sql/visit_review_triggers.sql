WITH RECURSIVE times AS (
    SELECT DISTINCT visit_id, history_at
    FROM {codable_notes}
    JOIN note_history USING (note_id)
    WHERE visit_id IS NOT NULL AND history_at IS NOT NULL
), chosen AS (
    SELECT visit_id, 1 AS trigger_no, min(history_at) AS triggered_at FROM times GROUP BY visit_id
    UNION ALL
    SELECT visit_id, trigger_no + 1, min(history_at)
    FROM chosen
    JOIN times USING (visit_id)
    WHERE history_at >= triggered_at + INTERVAL 72 HOUR
    GROUP BY visit_id, trigger_no
)
SELECT c.visit_id, trigger_no, triggered_at, count(*) AS covered_times
FROM times t
ASOF JOIN chosen c ON t.visit_id = c.visit_id AND t.history_at >= c.triggered_at
GROUP BY ALL
