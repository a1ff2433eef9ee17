WITH latest AS (
    SELECT note_id, lower(rtrim(item_name, ' ')) AS item, item_value
    FROM observations o
    JOIN notes USING (note_id, patient_id, chart_id)
    JOIN observation_items USING (item_id)
    JOIN observation_values v USING (observation_doc_id, patient_id)
    WHERE o.is_canceled = 0 AND v.active = 1 AND item_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY note_id, item ORDER BY recorded_at DESC NULLS LAST, item_value
    ) = 1
)
SELECT note_id,
       min(item_value) FILTER (item = 'service topic') AS service_topic,
       min(item_value) FILTER (item = 'pain level') AS pain_level,
       min(item_value) FILTER (item = 'mobility') AS mobility,
       min(item_value) FILTER (item = 'discharge plan') AS discharge_plan
FROM notes
LEFT JOIN latest USING (note_id)
GROUP BY ALL
