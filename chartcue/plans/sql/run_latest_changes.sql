SELECT DISTINCT * EXCLUDE (history_at)
FROM {run_activity}
QUALIFY signed_at = max(signed_at) OVER (PARTITION BY window_start, note_id)
