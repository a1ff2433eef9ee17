-- The change log with the label of each status code; the list holds the labels of codes 0 to 9.
SELECT *,
       CASE WHEN status_code BETWEEN 0 AND 9
            THEN ['No Document status', 'Incomplete,Appended', 'Complete,Appended',
                  'Final,Appended', 'Appended', 'Incomplete', 'Complete', 'Final', 'Cancelled',
                  'In-Progress'][status_code + 1]
            ELSE 'Check SCM'
       END AS status_label
FROM note_history
