WITH runs AS {pinned_run},
choices(lookup_kind, entity_id, choice) AS (
    SELECT 'primary_id', provider_id, id_code FROM {run_roster}
    UNION ALL
    SELECT 'division', provider_id, division
    FROM {run_division_candidates} JOIN providers USING (provider_id)
    UNION ALL
    SELECT 'service', note_id, service FROM {run_service_candidates}
)
SELECT lookup_kind, entity_id, count(DISTINCT lower(rtrim(choice, ' '))) AS choice_count,
       min(choice) AS least_choice, max(choice) AS greatest_choice
FROM choices
GROUP BY ALL
HAVING choice_count > 1
