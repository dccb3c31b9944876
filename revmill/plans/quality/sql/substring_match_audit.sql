-- uses: mentions
SELECT leadid, ifnull(containing, 0)::BIGINT AS substring_matches, ifnull(listing, 0) AS entry_matches,
       substring_matches <> entry_matches AS differs
FROM leads
LEFT JOIN (SELECT leadid, sum(deliveries) AS containing
           FROM leads
           JOIN (SELECT customer_ids, count(*) AS deliveries FROM interactions GROUP BY 1)
             ON contains(customer_ids, leadid)
           GROUP BY 1) USING (leadid)
LEFT JOIN (SELECT leadid, count(*) AS listing FROM mentions GROUP BY 1) USING (leadid)
