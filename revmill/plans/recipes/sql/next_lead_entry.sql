SELECT leadid, lead_source, date_entered,
       lead(date_entered) OVER (PARTITION BY lead_source ORDER BY date_entered NULLS LAST, leadid)
           AS next_entered_at
FROM leads
