SELECT h.note_id, h.patient_id, h.history_at, min(a.observation_id) AS attestation_id
FROM note_history h
LEFT JOIN {live_attestations} a
  ON a.note_id = h.note_id AND a.patient_id = h.patient_id
 AND a.recorded_at BETWEEN h.history_at - INTERVAL 24 HOUR AND h.history_at + INTERVAL 24 HOUR
WHERE h.signature_status = 4 AND h.history_at IS NOT NULL
GROUP BY ALL
