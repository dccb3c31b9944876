-- uses: returning_leads, lead_contacts
SELECT chained.leadid, is_returning, previous_lead_ids,
       count(interaction_at) AS total_interactions,
       count(*) FILTER (status = 'answered') AS answered_calls,
       count(*) FILTER (status = 'not_answered') AS unanswered_calls,
       count(*) FILTER (interaction = 'omni_channel') AS whatsapp_messages,
       count(*) FILTER (interaction = 'email') AS emails
FROM returning_leads AS chained
LEFT JOIN lead_contacts AS contact
  ON contact.leadid = chained.leadid AND interaction_at < ifnull(next_entered_at, 'infinity')
GROUP BY ALL
