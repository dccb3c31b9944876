SELECT leadid, first_name || ' ' || last_name AS full_name, date_entered, lead_source,
       if(country IN ('0', ''), 'None', country) AS country, assign_to, status,
       leadlifetime AS lifetime_days,
       if(accountid IN (SELECT accountid FROM customers), 'Y', 'N') AS sold
FROM leads
WHERE product = 'product_a' AND date_entered >= DATE '2026-02-01'
  AND leadid <> 'xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx'
  AND NOT contains(lower(full_name), 'test')
