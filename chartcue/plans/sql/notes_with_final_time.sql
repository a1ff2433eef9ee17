SELECT * FROM {codable_notes} LEFT JOIN {final_times} USING (note_id)
