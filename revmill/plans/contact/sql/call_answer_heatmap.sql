SELECT department, dayofweek(interaction_at)::INTEGER AS day_of_week,
       hour(interaction_at)::INTEGER AS hour_of_day, count(*) AS calls,
       count(*) FILTER (status = 'answered') AS answered_calls, answered_calls / calls AS answer_rate,
       avg(duration) FILTER (status = 'answered' AND duration >= 0) AS mean_talk_seconds
FROM (SELECT DISTINCT * FROM interactions)
WHERE interaction = 'call' AND direction = 'outbound' AND interaction_at IS NOT NULL
GROUP BY 1, 2, 3
