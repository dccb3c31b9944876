-- uses: staged_leads, opportunity_buckets
SELECT assign_to,
       CASE WHEN age > 90 THEN '91+' WHEN age > 30 THEN '31-90' WHEN age > 7 THEN '8-30'
            ELSE '0-7' END AS age_band,
       count(*) AS leads, sum(open_opportunity)::DECIMAL(28,2) AS open_value,
       open_value::DOUBLE / nullif(sum(open_value) OVER (PARTITION BY assign_to), 0)::DOUBLE AS agent_share,
       min(date_entered) AS oldest_entered_at
FROM (SELECT *, DATE '2026-02-26' - date_entered::DATE AS age FROM staged_leads)
JOIN opportunity_buckets USING (leadid)
WHERE open_opportunity IS NOT NULL
GROUP BY 1, 2
