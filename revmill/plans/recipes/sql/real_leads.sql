SELECT leadid, first_name, last_name, status FROM leads
WHERE leadid <> 'xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx' AND status <> 'Invalid_test'
  AND first_name NOT ILIKE '%test%' AND last_name NOT ILIKE '%test%'
