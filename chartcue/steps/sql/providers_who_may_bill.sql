SELECT *
FROM providers
WHERE lower(rtrim(occupation, ' ')) IN (
    'attending', 'resident', 'physician', 'physician assistant', 'nurse practitioner',
    'clinical psychologist', 'licensed clinical social worker')
