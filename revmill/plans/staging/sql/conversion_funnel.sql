-- uses: lead_staging
SELECT product, date_trunc('month', date_entered)::DATE AS entry_month, count(*) AS leads,
       count(coalesce(opportunity_sale, opportunity_failed, open_opportunity)) AS proposals,
       count(*) FILTER (has_sale = 'Yes') AS sold_leads,
       sold_leads / count(*) AS conversion_rate,
       median(leadlifetime::DOUBLE) AS median_lifetime,
       ifnull(sum(open_opportunity), 0)::DECIMAL(28,2) AS open_value
FROM lead_staging
GROUP BY 1, 2
