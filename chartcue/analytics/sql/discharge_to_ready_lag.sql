WITH lags AS (
    SELECT date_trunc('month', discharged_at)::DATE AS discharge_month,
           CASE WHEN count(final_at) = count(*)
                THEN greatest(epoch_us(max(final_at)) - epoch_us(discharged_at), 0) / 3.6e9
           END AS hours
    FROM visits
    JOIN {notes_with_final_time} USING (visit_id)
    WHERE discharged_at IS NOT NULL
    GROUP BY visit_id, discharged_at
)
SELECT discharge_month, count(*) AS visit_count, count(hours) AS ready_count,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM lags
GROUP BY ALL
