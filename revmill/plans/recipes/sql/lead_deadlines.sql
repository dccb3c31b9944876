SELECT leadid, date_entered + INTERVAL 1 DAY AS follow_up_at, date_entered + INTERVAL 6 MONTH AS archive_at,
       (DATE '2026-02-26' - date_entered::DATE)::INTEGER AS age_days,
       (epoch_us(status_changed) - epoch_us(date_entered)) / 1e6 AS seconds_to_status
FROM leads
