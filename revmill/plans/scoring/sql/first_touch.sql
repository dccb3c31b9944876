-- uses: active_leads, lead_contacts, opening_hours
SELECT leadid, interaction_at AS first_interaction_at,
       CASE interaction WHEN 'call' THEN 'Phone' WHEN 'omni_channel' THEN 'WhatsApp'
                        WHEN 'email' THEN 'Email' ELSE 'Unknown' END AS entry_channel,
       round(coalesce(
           (SELECT epoch_us(interaction_at) - epoch_us(opens) FROM opening_hours
            WHERE opens::DATE = date_entered::DATE
              AND date_entered < interaction_at AND interaction_at < opens),
           (SELECT sum(epoch_us(least(closes, interaction_at)) - epoch_us(greatest(opens, date_entered)))
            FROM opening_hours WHERE opens < interaction_at AND closes > date_entered),
           if(interaction_at IS NULL, NULL, 0)) / 3.6e9)::BIGINT::DOUBLE AS first_response_hours
FROM active_leads
LEFT JOIN (SELECT DISTINCT ON (leadid) leadid, interaction, interaction_at
           FROM lead_contacts ORDER BY interaction_at, interaction NULLS LAST) USING (leadid)
