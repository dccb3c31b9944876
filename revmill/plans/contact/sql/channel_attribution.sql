-- uses: mentions
SELECT product,
       CASE interaction WHEN 'call' THEN 'Phone' WHEN 'omni_channel' THEN 'WhatsApp'
                        WHEN 'email' THEN 'Email' ELSE 'Unknown' END AS channel,
       count(*) AS touches, count(*) FILTER (turn = 1) AS first_touch_leads,
       count(*) FILTER (turn = turns) AS last_touch_leads, sum(1 / turns) AS equal_credit
FROM (SELECT product, interaction, count(*) OVER (PARTITION BY leadid) AS turns,
             row_number() OVER (PARTITION BY leadid ORDER BY interaction_at, interaction_id) AS turn
      FROM (SELECT DISTINCT * FROM mentions) JOIN leads USING (leadid)
      WHERE leads.status = 'Converted' AND interaction_at BETWEEN date_entered AND date_converted)
GROUP BY 1, 2
