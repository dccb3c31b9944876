SELECT leadid, phone_key, first(leadid) OVER visits AS original_leadid,
       lag(leadid) OVER visits AS previous_leadid, row_number() OVER visits - 1 AS repeat_number,
       (epoch_us(date_entered) - epoch_us(lag(date_entered) OVER visits)) // 3600000000
           AS hours_since_previous
FROM (SELECT *, right(regexp_replace(phone_mobile, '[^0-9]', '', 'g'), 10) AS phone_key FROM leads)
WHERE length(phone_key) = 10 AND date_entered IS NOT NULL
WINDOW visits AS (PARTITION BY phone_key ORDER BY date_entered, leadid)
QUALIFY repeat_number > 0
