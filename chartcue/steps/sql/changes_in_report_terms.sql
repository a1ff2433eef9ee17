SELECT note_id, user_id AS editor_id, created_at AS signed_at FROM note_history
