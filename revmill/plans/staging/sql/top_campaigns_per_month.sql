-- uses: campaign_roi
SELECT entry_month,
       (row_number() OVER (PARTITION BY entry_month
                           ORDER BY won_value DESC, sold_leads DESC, campaignnum))::INTEGER AS place,
       campaignnum, leads, sold_leads, won_value,
       won_value::DOUBLE / nullif(sum(won_value) OVER (PARTITION BY entry_month), 0)::DOUBLE AS month_share
FROM campaign_roi
WHERE campaignnum <> 0
QUALIFY place <= 5
