-- uses: mentions
SELECT DISTINCT admin_user_name, leadid FROM mentions
