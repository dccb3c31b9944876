-- uses: mentions
SELECT interaction_id, leadid FROM mentions
