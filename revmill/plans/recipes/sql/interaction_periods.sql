SELECT interaction_id, date_trunc('hour', interaction_at) AS hour_start, interaction_at::DATE AS day_start,
       day_start - dayofweek(interaction_at)::INTEGER AS week_start,
       date_trunc('month', interaction_at)::DATE AS month_start
FROM interactions
