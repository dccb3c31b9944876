SELECT leadid, date_entered, strftime(date_entered, '%Y-%m') = '2026-02' AS in_this_month,
       date_entered >= DATE '2025-08-01' AS in_recent_months
FROM leads WHERE date_entered >= DATE '2025-02-26'
