SELECT note_id, h.user_id, h.history_at, n.author_id, author.occupation AS author_occupation,
       editor.display_name AS editor_name, editor.occupation AS editor_occupation,
       coalesce(h.user_id = n.author_id, false) AS by_author,
       EXISTS (
           FROM provider_ids i
           WHERE i.provider_id = h.user_id AND i.active = 1
             AND lower(rtrim(i.id_type, ' ')) = 'primary id'
       ) AS editor_has_primary_id
FROM note_history h
LEFT JOIN notes n USING (note_id)
LEFT JOIN providers author ON author.provider_id = n.author_id
LEFT JOIN providers editor ON editor.provider_id = h.user_id
