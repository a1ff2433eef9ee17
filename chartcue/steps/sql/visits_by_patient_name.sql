SELECT *
FROM visits
ORDER BY lower(rtrim(patient_name, ' ')) NULLS FIRST, lower(rtrim(visit_status, ' ')) NULLS FIRST,
         discharged_at NULLS FIRST, visit_id
