WITH uses(link_name, value, target) AS (
    SELECT 'provider_ids.provider_id', provider_id, 'providers' FROM provider_ids
    UNION ALL SELECT 'user_groups.user_id', user_id, 'providers' FROM user_groups
    UNION ALL SELECT 'user_groups.group_id', group_id, 'groups' FROM user_groups
    UNION ALL SELECT 'notes.author_id', author_id, 'providers' FROM notes
    UNION ALL SELECT 'notes.visit_id', visit_id, 'visits' FROM notes
    UNION ALL SELECT 'notes.template_id', template_id, 'templates' FROM notes
    UNION ALL SELECT 'note_templates.category_id', category_id, 'categories' FROM note_templates
    UNION ALL SELECT 'note_history.user_id', user_id, 'providers' FROM note_history
    UNION ALL SELECT 'note_history.note_id', note_id, 'notes' FROM note_history
    UNION ALL SELECT 'observations.note_id', note_id, 'notes' FROM observations
    UNION ALL SELECT 'observations.item_id', item_id, 'items' FROM observations
    UNION ALL SELECT 'observation_values.observation_doc_id', observation_doc_id, 'observations'
              FROM observation_values
), targets(target, value, found) AS (
    SELECT 'providers', provider_id, true FROM providers
    UNION SELECT 'groups', group_id, true FROM signature_groups
    UNION SELECT 'visits', visit_id, true FROM visits
    UNION SELECT 'templates', template_id, true FROM note_templates
    UNION SELECT 'categories', category_id, true FROM review_categories
    UNION SELECT 'notes', note_id, true FROM notes
    UNION SELECT 'items', item_id, true FROM observation_items
    UNION SELECT 'observations', observation_doc_id, true FROM observations
)
SELECT link_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(value) FILTER (found IS NULL) AS broken_count,
       count(DISTINCT value) FILTER (found IS NULL) AS missing_keys
FROM uses
LEFT JOIN targets USING (target, value)
GROUP BY ALL
