SELECT division, count(*) AS row_count, count(DISTINCT provider_id) AS provider_count
FROM {provider_roster}
GROUP BY ALL
