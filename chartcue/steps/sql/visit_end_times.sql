SELECT visit_id, coalesce(discharged_at, closed_at) AS ended_at FROM visits
