SELECT visit_id, count(*) AS note_count, max(final_at) AS ready_at
FROM visits
JOIN {notes_with_final_time} USING (visit_id)
WHERE lower(rtrim(visit_status, ' ')) IS DISTINCT FROM 'adm'
GROUP BY ALL
HAVING count(final_at) = count(*)
