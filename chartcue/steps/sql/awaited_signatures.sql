SELECT note_id, if(to_be_signed = 1, 'Yes', 'No') AS awaits_signature FROM notes
