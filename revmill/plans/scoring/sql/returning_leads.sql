-- uses: active_leads, lead_chains
SELECT leadid, is_returning, previous_lead_ids, previous_status, next_entered_at FROM lead_chains
UNION
SELECT leadid, 'N', 'None', NULL, NULL FROM active_leads ANTI JOIN lead_chains USING (leadid)
