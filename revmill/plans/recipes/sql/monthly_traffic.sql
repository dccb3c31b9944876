SELECT date_trunc('month', interaction_at)::DATE AS traffic_month, department, interaction,
       count(*) AS deliveries
FROM interactions
WHERE interaction_at IS NOT NULL
GROUP BY ALL
