SELECT leadid, assign_to, date_entered, status,
       lag(status) OVER (PARTITION BY assign_to ORDER BY date_entered NULLS LAST, leadid) AS previous_status
FROM leads
