-- uses: mentions
WITH RECURSIVE
     listed AS (SELECT DISTINCT customer_ids, leadid FROM mentions SEMI JOIN leads USING (leadid)),
     linked AS (SELECT DISTINCT one.leadid, other.leadid AS neighbour
                FROM listed AS one JOIN listed AS other USING (customer_ids)),
     reached(leadid, origin) AS (
         SELECT leadid, leadid FROM leads
         UNION
         SELECT neighbour, origin FROM reached JOIN linked USING (leadid) WHERE origin < neighbour)
SELECT leadid, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       row_number() OVER (PARTITION BY cluster_id ORDER BY date_entered NULLS LAST, leadid) AS visit_number
FROM leads JOIN (SELECT leadid, min(origin) AS cluster_id FROM reached GROUP BY 1) USING (leadid)
