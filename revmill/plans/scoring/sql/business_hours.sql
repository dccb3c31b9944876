-- uses: opening_hours
SELECT leadid,
       round(coalesce(
           (SELECT epoch_us(status_changed) - epoch_us(opens) FROM opening_hours
            WHERE opens::DATE = date_entered::DATE
              AND date_entered < status_changed AND status_changed < opens),
           (SELECT sum(epoch_us(least(closes, status_changed)) - epoch_us(greatest(opens, date_entered)))
            FROM opening_hours
            WHERE date_entered < status_changed AND opens < status_changed AND closes > date_entered),
           0) / 3.6e9)::BIGINT AS working_hours
FROM leads
