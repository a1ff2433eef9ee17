SELECT note_id, user_id, history_at, display_name AS attending_display_name,
       id_code AS attending_id_code, occupation AS attending_occupation,
       division AS attending_division
FROM note_history
LEFT JOIN (
    SELECT * FROM {provider_roster} WHERE lower(rtrim(occupation, ' ')) = 'attending'
) ON provider_id = user_id
