-- uses: lead_waits
SELECT product, date_trunc('month', date_entered)::DATE AS entry_month, count(*) AS leads,
       count(touched_at) AS responded, count(*) FILTER (waited > 4) AS breaches,
       median(waited) AS median_hours
FROM lead_waits
GROUP BY 1, 2
