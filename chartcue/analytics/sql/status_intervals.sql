WITH islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY note_id, status_code ORDER BY place) AS island
    FROM {numbered_status_changes}
)
SELECT note_id, (row_number() OVER in_order)::INT AS interval_no, status_code,
       min(created_at) AS valid_from, lead(min(created_at)) OVER in_order AS valid_to,
       count(*) AS change_count
FROM islands
GROUP BY note_id, status_code, island
WINDOW in_order AS (PARTITION BY note_id ORDER BY min(place))
