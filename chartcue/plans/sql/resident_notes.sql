SELECT n.*
FROM {codable_notes} n
JOIN providers p ON p.provider_id = n.author_id
WHERE lower(rtrim(p.occupation, ' ')) = 'resident'
