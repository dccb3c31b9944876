SELECT leadid, year(date_entered)::INTEGER AS entry_year, month(date_entered)::INTEGER AS entry_month,
       dayofweek(date_entered)::INTEGER AS day_of_week
FROM leads
