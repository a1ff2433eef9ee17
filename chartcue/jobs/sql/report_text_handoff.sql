SELECT * FROM {daily_notes_report}
