-- uses: lead_scores_one_per_lead
SELECT assign_to, count(*) AS leads, count(*) FILTER (sold = 'Y') AS sold_leads,
       count(*) FILTER (sla_breach = 'Y') AS breaches,
       count(*) FILTER (quality_tier = 'Critical') AS critical_leads,
       median(first_response_hours) AS median_response_hours,
       sum(total_score) / count(*) AS mean_score,
       (rank() OVER (ORDER BY sum(total_score) / count(*) DESC))::INTEGER AS score_rank
FROM lead_scores_one_per_lead
GROUP BY assign_to
