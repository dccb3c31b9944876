SELECT leadid, product, date_entered FROM leads ORDER BY date_entered DESC NULLS FIRST, leadid
