SELECT trim(lower(domain_name), ' ') AS domain_name,
       try_cast(regexp_extract(customer_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS customer_id,
       count(*) AS line_count, count(DISTINCT billing_lines.domain_name) AS spellings
FROM billing_lines GROUP BY 1, 2
