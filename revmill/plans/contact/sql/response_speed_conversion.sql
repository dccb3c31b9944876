-- uses: lead_waits
SELECT product,
       CASE WHEN waited > 4 THEN 'late' WHEN waited > 2 THEN 'in_time' WHEN waited >= 0 THEN 'prompt'
            ELSE 'never' END AS response,
       count(*) AS leads, count(*) FILTER (status = 'Converted') AS converted,
       converted / count(*) AS conversion_rate, conversion_rate / nullif(max(mean_rate), 0) AS lift
FROM (SELECT *, avg(if(status = 'Converted', 1, 0)) OVER (PARTITION BY product) AS mean_rate
      FROM lead_waits WHERE status <> 'Invalid_test')
GROUP BY 1, 2
