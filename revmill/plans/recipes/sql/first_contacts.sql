-- uses: mentions
SELECT DISTINCT ON (leads.leadid) leads.leadid, date_entered, interaction_at, interaction
FROM leads LEFT JOIN mentions ON mentions.leadid = leads.leadid AND interaction_at >= date_entered
ORDER BY interaction_at, interaction NULLS LAST
