-- uses: mentions
SELECT leadid, count(*) AS estimated_rows, (SELECT count(*) FROM interactions) AS total_rows
FROM mentions
GROUP BY leadid
HAVING count(*) * 500 >= (SELECT count(*) FROM interactions)
