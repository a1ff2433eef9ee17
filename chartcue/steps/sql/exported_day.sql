SELECT * FROM {daily_extract_export} WHERE report_date = DATE '2024-01-15'
