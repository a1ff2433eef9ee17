SELECT *, signature_status = 4 AS signs_in_full,
       signature_status = 4 AND status_code IN (2, 3, 6, 7) AS finalizes
FROM note_history
