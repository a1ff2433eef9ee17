SELECT visit_id,
       count(note_id) AS note_count,
       count(note_id) FILTER (final_at IS NULL) AS open_notes,
       count(note_id) FILTER (note_id IN (
           SELECT note_id FROM {resident_notes} EXCEPT SELECT note_id FROM {live_attestations}
       )) AS unattested_notes,
       CASE WHEN lower(rtrim(visit_status, ' ')) = 'adm' THEN 'in_house'
            WHEN note_count = 0 THEN 'no_notes'
            WHEN open_notes > 0 THEN 'unsigned'
            WHEN unattested_notes > 0 THEN 'unattested'
            ELSE 'ready'
       END AS readiness
FROM visits
LEFT JOIN {notes_with_final_time} USING (visit_id)
GROUP BY visit_id, visit_status
