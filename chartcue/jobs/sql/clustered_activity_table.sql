SELECT a.*, p.occupation AS author_occupation
FROM {note_activity} a
JOIN providers p ON p.provider_id = a.author_id
