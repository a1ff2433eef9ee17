SELECT run_time, provider_id, p.display_name, i.id_code, p.occupation, d.division
FROM {run_divisions} d
JOIN (SELECT DISTINCT run_time, account_cutoff FROM runs) r USING (run_time)
JOIN providers p USING (provider_id)
JOIN provider_ids i USING (provider_id)
WHERE p.active = 1 AND p.account_active = 1 AND i.active = 1
  AND coalesce(p.account_expires_at > r.account_cutoff, true)
  AND lower(rtrim(p.occupation, ' ')) IN (
      'attending', 'resident', 'physician', 'physician assistant', 'nurse practitioner',
      'clinical psychologist', 'licensed clinical social worker')
  AND lower(rtrim(i.id_type, ' ')) = 'primary id'
  AND NOT starts_with(lower(i.id_code), 'outref')
