WITH waits AS (
    SELECT division,
           if(cosigned_at < authored_at, 0, epoch_us(cosigned_at) - epoch_us(authored_at)) / 3.6e9
               AS hours
    FROM {resident_notes}
    JOIN {provider_division} ON provider_id = author_id
    LEFT JOIN {cosignatures} USING (note_id)
    WHERE authored_at IS NOT NULL
)
SELECT division, count(*) AS note_count, count(hours) AS cosigned_count, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM waits
GROUP BY ALL
