SELECT provider_id, display_name, min(id_code) AS id_code
FROM providers
LEFT JOIN {active_primary_codes} USING (provider_id)
GROUP BY ALL
