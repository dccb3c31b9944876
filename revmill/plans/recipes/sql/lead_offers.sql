SELECT leadid, product, opportunities.* EXCLUDE (leadid)
FROM leads LEFT JOIN opportunities USING (leadid)
