SELECT product, date_entered::DATE - dayofweek(date_entered)::INTEGER AS cohort_week,
       count(*) AS leads, count(delay) AS converted,
       count(*) FILTER (delay <= 7) AS within_7, count(*) FILTER (delay <= 30) AS within_30,
       count(*) FILTER (delay <= 90) AS within_90, median(delay) AS median_days
FROM (SELECT *, if(status = 'Converted' AND date_converted >= date_entered,
                   (epoch_us(date_converted) - epoch_us(date_entered)) / 8.64e10, NULL) AS delay
      FROM leads)
WHERE date_entered IS NOT NULL AND status <> 'Invalid_test'
GROUP BY 1, 2
