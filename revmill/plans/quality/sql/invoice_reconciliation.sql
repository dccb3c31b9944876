WITH live_lines AS (
    SELECT invoice_id, feature_total_price,
           try_cast(regexp_extract(customer_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS billed_customer
    FROM billing_lines
    WHERE NOT is_deleted AND invoice_id IS NOT NULL)
SELECT *
FROM (SELECT coalesce(invoices.invoice_id, live_lines.invoice_id) AS invoice_id,
             max(CASE WHEN invoices.invoice_id IS NULL THEN 'no_header'
                      WHEN live_lines.invoice_id IS NULL THEN if(NOT is_deleted, 'no_lines', NULL)
                      WHEN is_deleted IS NOT FALSE THEN 'deleted_header'
                      WHEN billed_customer IS DISTINCT FROM customer_id THEN 'customer_mismatch' END) AS problem,
             count(live_lines.invoice_id) AS line_count,
             ifnull(sum(feature_total_price), 0)::DECIMAL(28,2) AS amount
      FROM invoices FULL JOIN live_lines ON invoices.invoice_id = live_lines.invoice_id
      GROUP BY 1)
WHERE problem IS NOT NULL
