SELECT date_trunc('hour', history_at) AS hour_start, status_label, count(*) AS change_count,
       count(*) FILTER (signature_status = 4) AS signature_count
FROM {labelled_history}
WHERE history_at IS NOT NULL
GROUP BY ALL
