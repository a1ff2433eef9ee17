SELECT note_id, author_id,
       EXISTS (
           FROM {provider_roster}
           WHERE provider_id = author_id AND lower(rtrim(occupation, ' ')) = 'resident'
       ) AS by_resident
FROM notes
