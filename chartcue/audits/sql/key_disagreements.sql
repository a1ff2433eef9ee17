WITH pairs(copied_key, agrees) AS (
    SELECT unnest(['notes.patient_id', 'notes.chart_id', 'notes.archive_type']),
           unnest([n.patient_id = v.patient_id, n.chart_id = v.chart_id,
                   n.archive_type = if(v.archive_type = 99, 0, v.archive_type)])
    FROM notes n JOIN visits v USING (visit_id)
    UNION ALL
    SELECT unnest(['note_history.patient_id', 'note_history.archive_type']),
           unnest([h.patient_id = n.patient_id, h.archive_type = n.archive_type])
    FROM note_history h JOIN notes n USING (note_id)
    UNION ALL
    SELECT unnest(['observations.patient_id', 'observations.chart_id']),
           unnest([o.patient_id = n.patient_id, o.chart_id = n.chart_id])
    FROM observations o JOIN notes n USING (note_id)
)
SELECT copied_key, count(*) AS linked_count, count(*) FILTER (agrees IS NOT TRUE) AS differ_count
FROM pairs
GROUP BY ALL
