-- uses: mentions
SELECT leads.leadid, date_entered, date_converted, count(interaction_id) AS interactions,
       count(*) FILTER (interaction = 'call') AS calls
FROM leads
LEFT JOIN mentions ON mentions.leadid = leads.leadid AND interaction_at >= date_entered
                  AND interaction_at < ifnull(date_converted, 'infinity')
GROUP BY ALL
