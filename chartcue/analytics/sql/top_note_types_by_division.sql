WITH counts AS (
    SELECT division, lower(rtrim(note_type, ' ')) AS note_type, count(*) AS note_count
    FROM {eligible_notes}
    JOIN {provider_division} ON provider_id = author_id
    WHERE rtrim(note_type, ' ') <> ''
    GROUP BY ALL
)
SELECT division,
       row_number() OVER (PARTITION BY division ORDER BY note_count DESC, note_type)::INT
           AS type_rank,
       note_type, note_count,
       note_count / sum(note_count) OVER (PARTITION BY division) AS note_share
FROM counts
QUALIFY type_rank <= 5
