SELECT leadid, campaignnum, date_entered, cost_per_lead_usd, cost_per_lead_ils
FROM leads
LEFT JOIN campaign_costs
  ON campaignid = campaignnum AND cost_year = year(date_entered) AND cost_month = month(date_entered)
