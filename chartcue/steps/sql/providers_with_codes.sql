SELECT provider_id, display_name, id_code, id_type, i.active
FROM providers
JOIN provider_ids i USING (provider_id)
