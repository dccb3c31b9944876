-- uses: matched_interactions, active_leads
-- One row per active lead and matched interaction that mentions it at or after its entry.
SELECT leadid, interaction, interaction_at, mention.status
FROM (SELECT interaction, interaction_at, status,
             unnest(list_distinct([trim(piece, ' ') FOR piece IN string_split(customer_ids, ',')])) AS leadid
      FROM matched_interactions) AS mention
JOIN active_leads USING (leadid)
WHERE interaction_at >= date_entered
