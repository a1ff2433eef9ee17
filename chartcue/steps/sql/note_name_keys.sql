SELECT note_id, note_name, lower(rtrim(note_name, ' ')) AS name_key FROM notes
