-- uses: list_entries
SELECT interaction_id, customer_ids, interaction_at FROM interactions
WHERE interaction_id IN (SELECT interaction_id FROM list_entries JOIN leads USING (leadid))
