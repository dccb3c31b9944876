-- uses: active_leads, first_touch, interaction_counts, lead_flags
SELECT leadid, is_returning, previous_lead_ids,
       CASE WHEN 'Y' IN (sla_breach, unassigned, returning_lost, overdue_lifetime) THEN 'Critical'
            WHEN 'Y' IN (stale_new, zero_contact, no_outbound_calls) THEN 'Problematic'
            WHEN answered_calls >= 1 AND first_response_hours <= 2 AND lifetime_days < 5 THEN 'Excellent'
            ELSE 'Good' END AS quality_tier
FROM lead_flags
JOIN interaction_counts USING (leadid, is_returning, previous_lead_ids)
JOIN active_leads USING (leadid)
JOIN first_touch USING (leadid)
