SELECT * FROM notes WHERE is_canceled = 0 AND entry_type IN (1, 4)
