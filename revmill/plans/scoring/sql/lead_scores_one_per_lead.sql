-- uses: lead_scores, lead_chains
SELECT lead_scores.*
FROM lead_scores
LEFT JOIN lead_chains USING (leadid, is_returning, previous_lead_ids)
QUALIFY row_number() OVER (PARTITION BY leadid ORDER BY piece_count DESC, customer_ids) = 1
