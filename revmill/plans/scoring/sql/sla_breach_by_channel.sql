-- uses: active_leads, first_touch
SELECT *, breaches / leads AS breach_rate,
       sum(breaches) OVER so_far / sum(leads) OVER so_far AS running_breach_rate
FROM (SELECT entry_channel, date_entered::DATE AS entry_date, count(*) AS leads,
             count(first_interaction_at) AS responded,
             count(*) FILTER (first_response_hours > 4) AS breaches
      FROM first_touch JOIN active_leads USING (leadid)
      GROUP BY ALL)
WINDOW so_far AS (PARTITION BY entry_channel ORDER BY entry_date)
