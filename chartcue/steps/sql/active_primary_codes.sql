SELECT * FROM provider_ids WHERE active = 1 AND lower(rtrim(id_type, ' ')) = 'primary id'
