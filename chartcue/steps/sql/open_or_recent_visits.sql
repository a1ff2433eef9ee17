SELECT *
FROM visits
WHERE lower(rtrim(visit_status, ' ')) = 'adm'
   OR greatest(discharged_at, closed_at) > TIMESTAMP '2023-01-16 06:00:00'
