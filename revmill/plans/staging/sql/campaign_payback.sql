WITH dated AS (SELECT * FROM leads WHERE date_entered IS NOT NULL),
     credited AS (
         SELECT leadid,
                (SELECT sum(feature_total_price)
                 FROM billing_lines JOIN invoices USING (invoice_id)
                 WHERE invoices.customer_id = earliest.customer_id
                   AND NOT invoices.is_deleted AND NOT billing_lines.is_deleted
                   AND invoice_date >= earliest.date_entered::DATE) AS revenue
         FROM (SELECT DISTINCT ON (customer_id) * FROM dated WHERE customer_id <> 0
               ORDER BY date_entered, leadid) AS earliest)
SELECT campaignnum, count(*) AS leads, sum(cost_per_lead_ils)::DECIMAL(28,2) AS total_cost,
       count(credited.leadid) AS customers_won,
       ifnull(sum(revenue), 0)::DECIMAL(28,2) AS billed_revenue,
       billed_revenue::DOUBLE / nullif(total_cost, 0)::DOUBLE AS payback
FROM dated
LEFT JOIN credited USING (leadid)
LEFT JOIN campaign_costs
  ON campaignid = campaignnum AND cost_year = year(date_entered) AND cost_month = month(date_entered)
WHERE campaignnum <> 0
GROUP BY campaignnum
