-- uses: subscription_lines
WITH RECURSIVE
     bills AS (SELECT list_sort(list(DISTINCT feature_name)) AS features
               FROM subscription_lines WHERE feature_name IS NOT NULL
               GROUP BY domain_name, billing_month),
     subsets(chosen, rest, weight) AS (
         SELECT []::VARCHAR[], features, count(*) FROM bills GROUP BY features
         UNION ALL
         SELECT list_append(chosen, rest[pick]), rest[pick + 1:], weight
         FROM (SELECT *, unnest(generate_series(1, len(rest))) AS pick FROM subsets))
SELECT array_to_string(chosen, ',') AS bundle, len(chosen)::INTEGER AS bundle_size,
       sum(weight)::BIGINT AS baskets, sum(weight) / (SELECT count(*) FROM bills) AS support
FROM subsets
WHERE len(chosen) >= 2
GROUP BY chosen
HAVING sum(weight) * 50 >= (SELECT count(*) FROM bills)
