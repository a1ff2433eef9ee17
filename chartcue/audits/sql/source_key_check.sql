WITH ids(table_name, id) AS (
    SELECT 'providers', provider_id FROM providers
    UNION ALL SELECT 'signature_groups', group_id FROM signature_groups
    UNION ALL SELECT 'visits', visit_id FROM visits
    UNION ALL SELECT 'notes', note_id FROM notes
    UNION ALL SELECT 'note_templates', template_id FROM note_templates
    UNION ALL SELECT 'review_categories', category_id FROM review_categories
    UNION ALL SELECT 'observation_items', item_id FROM observation_items
)
SELECT table_name, count(*) AS row_count, count(*) - count(id) AS null_count,
       count(DISTINCT id) FILTER (uses > 1) AS repeated_keys
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, id) AS uses FROM ids)
GROUP BY ALL
