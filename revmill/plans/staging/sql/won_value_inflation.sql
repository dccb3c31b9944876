-- uses: staged_leads, opportunity_buckets
SELECT date_trunc('month', date_entered)::DATE AS entry_month, count(*) AS leads,
       count(*) FILTER (leadid IN (SELECT leadid FROM opportunities GROUP BY 1 HAVING count(*) >= 2))
           AS inflated_leads,
       sum(opportunity_sale)::DECIMAL(28,2) AS reported_value,
       sum(estimated_profit)::DECIMAL(28,2) AS corrected_value,
       (reported_value - corrected_value)::DECIMAL(28,2) AS overstatement
FROM staged_leads
JOIN opportunity_buckets USING (leadid)
JOIN customers USING (accountid)
WHERE product = 'product_a' AND opportunity_sale IS NOT NULL
GROUP BY 1
