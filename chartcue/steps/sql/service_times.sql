SELECT note_id, service_at_utc AS service_at, service_at_utc::DATE::TIMESTAMP AS service_day
FROM notes
