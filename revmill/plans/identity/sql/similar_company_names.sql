WITH companies AS (
    SELECT trim(lower(company_name), ' ') AS company, count(*) AS leads
    FROM leads WHERE length(company) >= 8 GROUP BY 1),
     -- Each name with a wildcard in place of one letter, or between two.
     patterns AS (
    SELECT company, leads, company[:kept] AS head, company[kept + skipped + 1:] AS tail
    FROM (SELECT *, unnest(generate_series(0, length(company))) AS kept FROM companies),
         (VALUES (0), (1)) AS edits(skipped))
SELECT DISTINCT a.company AS name_a, b.company AS name_b, a.leads AS leads_a, b.leads AS leads_b
FROM patterns AS a JOIN patterns AS b USING (head, tail)
WHERE a.company < b.company
