WITH spellings(source, spelling) AS (
    SELECT 'providers.occupation', occupation FROM providers
    UNION ALL SELECT 'provider_ids.id_type', id_type FROM provider_ids
    UNION ALL SELECT 'visits.visit_status', visit_status FROM visits
    UNION ALL SELECT 'notes.note_name', note_name FROM notes
    UNION ALL SELECT 'observation_values.item_value', item_value FROM observation_values
)
SELECT source, lower(rtrim(spelling, ' ')) AS text_key, count(*) AS spelling_count,
       sum(uses)::BIGINT AS row_count,
       first(spelling ORDER BY uses DESC, spelling) AS usual_spelling
FROM (SELECT *, count(*) AS uses FROM spellings WHERE spelling IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING count(*) > 1
