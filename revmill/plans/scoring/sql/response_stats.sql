-- uses: lead_scores
SELECT median(first_response_hours) AS median_response_hours,
       avg(lifetime_days) AS mean_lifetime_days,
       median(lifetime_days::DOUBLE) AS median_lifetime_days,
       avg(total_interactions) AS mean_interactions,
       avg(answered_calls) AS mean_answered_calls
FROM lead_scores
