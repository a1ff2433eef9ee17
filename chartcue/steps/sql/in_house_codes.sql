SELECT * FROM provider_ids WHERE NOT starts_with(lower(id_code), 'outref')
