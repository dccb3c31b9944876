SELECT trim(lower(domain_name), ' ') AS domain_name,
       date_trunc('month', invoice_date)::DATE AS billing_month,
       nullif(feature_name, 'credit') AS feature_name, feature_total_price AS price,
       lower(rtrim(customerinvoicestatus, ' ')) = 'final bill' AS is_final
FROM billing_lines
WHERE NOT is_deleted AND invoice_date IS NOT NULL AND domain_name IS NOT NULL
