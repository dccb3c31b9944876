SELECT date_trunc('month', invoice_date)::DATE AS billing_month, customer_type,
       count(*) AS line_count, sum(feature_total_price)::DECIMAL(28,2) AS amount
FROM billing_lines GROUP BY ALL
