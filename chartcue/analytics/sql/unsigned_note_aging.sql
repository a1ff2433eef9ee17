WITH waiting AS (
    SELECT *, DATE '2024-01-16' - authored_at::DATE AS age
    FROM {notes_with_final_time}
    WHERE authored_at <= TIMESTAMP '2024-01-16 06:00:00'
      AND (final_at IS NULL OR final_at > TIMESTAMP '2024-01-16 06:00:00')
)
SELECT author_id, count(*) AS open_notes,
       count(*) FILTER (age BETWEEN 0 AND 2) AS days_0_2,
       count(*) FILTER (age BETWEEN 3 AND 7) AS days_3_7,
       count(*) FILTER (age BETWEEN 8 AND 30) AS days_8_30,
       count(*) FILTER (age > 30) AS days_over_30,
       first(note_id ORDER BY authored_at, note_id) AS oldest_note_id
FROM waiting
GROUP BY ALL
