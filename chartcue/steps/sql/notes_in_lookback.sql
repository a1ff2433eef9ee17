SELECT * FROM notes WHERE authored_at > TIMESTAMP '2023-01-16 06:00:00'
