SELECT h.*
FROM note_history h
JOIN providers p ON p.provider_id = h.user_id
WHERE h.signature_status = 4 AND lower(rtrim(p.occupation, ' ')) = 'attending'
