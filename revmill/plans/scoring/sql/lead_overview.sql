-- uses: lead_scores
SELECT count(*) AS total_leads,
       count(*) FILTER (sold = 'Y') AS sold_leads,
       ((2000 * sold_leads + total_leads) // nullif(2 * total_leads, 0) * 0.1)::DECIMAL(4,1) AS sold_percent,
       total_leads - sold_leads AS unsold_leads,
       ((2000 * unsold_leads + total_leads) // nullif(2 * total_leads, 0) * 0.1)::DECIMAL(4,1) AS unsold_percent,
       count(*) FILTER (is_returning = 'Y') AS returning_leads,
       avg(total_score) AS mean_score
FROM lead_scores
