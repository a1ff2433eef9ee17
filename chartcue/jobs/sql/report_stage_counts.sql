SELECT 'provider_roster' AS stage, count(*) AS row_count,
       count(DISTINCT provider_id) AS entity_count
FROM {provider_roster}
UNION ALL SELECT 'eligible_notes', count(*), count(DISTINCT note_id) FROM {eligible_notes}
UNION ALL SELECT 'note_activity', count(*), count(DISTINCT note_id) FROM {note_activity}
UNION ALL SELECT 'latest_note_status', count(*), count(DISTINCT note_id) FROM {latest_note_status}
UNION ALL SELECT 'daily_notes_report', count(*), count(DISTINCT note_id) FROM {daily_notes_report}
