-- uses: lead_staging
SELECT campaignnum, date_trunc('month', date_entered)::DATE AS entry_month, count(*) AS leads,
       count(*) FILTER (has_sale = 'Yes') AS sold_leads,
       sum(cost_per_lead_ils)::DECIMAL(28,2) AS total_cost,
       ifnull(sum(opportunity_sale), 0)::DECIMAL(28,2) AS won_value,
       (won_value - total_cost)::DOUBLE / nullif(total_cost, 0)::DOUBLE AS roi,
       total_cost::DOUBLE / nullif(sold_leads, 0) AS cost_per_sale
FROM lead_staging
WHERE campaignnum IS NOT NULL
GROUP BY 1, 2
