-- uses: list_entries
SELECT leadid, product, interaction_id, interaction, interaction_at
FROM leads LEFT JOIN list_entries USING (leadid)
