-- uses: lead_scores
SELECT dimension, ifnull(nullif(shown, ''), 'Blank') AS label, count(*) AS leads,
       ((2000 * count(*) + max(all_rows)) // (2 * max(all_rows)) * 0.1)::DECIMAL(4,1) AS share_percent
FROM (SELECT unnest(['status', 'quality_tier', 'lead_source', 'entry_channel']) AS dimension,
             unnest([status, quality_tier, lead_source, entry_channel]) AS shown,
             (SELECT count(*) FROM lead_scores) AS all_rows
      FROM lead_scores)
GROUP BY 1, 2
