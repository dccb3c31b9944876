-- uses: staged_leads, opportunity_buckets, product_sales
SELECT product, activity, leadid, staged_leads.* EXCLUDE (product, activity, leadid, country),
       cost_per_lead_usd, cost_per_lead_ils,
       opportunity_buckets.* EXCLUDE (leadid), product_sales.* EXCLUDE (leadid), country
FROM staged_leads
JOIN opportunity_buckets USING (leadid)
JOIN product_sales USING (leadid)
LEFT JOIN campaign_costs
  ON campaignid = campaignnum AND cost_year = year(date_entered) AND cost_month = month(date_entered)
