WITH bills AS (
    SELECT trim(lower(domain_name), ' ') AS domain_name,
           date_trunc('month', invoice_date)::DATE AS billing_month,
           ifnull(sum(feature_total_price), 0)::DECIMAL(28,2) AS amount,
           bool_or(lower(rtrim(customerinvoicestatus, ' ')) = 'final bill') AS is_final
    FROM billing_lines
    WHERE NOT is_deleted AND invoice_date <= DATE '2026-02-26' AND domain_name IS NOT NULL
    GROUP BY 1, 2
), subscriptions AS (
    SELECT domain_name, max(billing_month) AS last_month,
           ifnull(max(billing_month) FILTER (amount > 0), min(billing_month)) AS quiet_from,
           last(amount ORDER BY billing_month) FILTER (amount > 0) AS last_paid
    FROM bills GROUP BY domain_name
)
SELECT domain_name, last_month,
       date_diff('month', last_month, DATE '2026-01-01')::INTEGER AS months_unbilled, last_paid
FROM subscriptions AS s
WHERE last_month < DATE '2025-12-01'
  AND NOT EXISTS (SELECT 1 FROM bills AS b
                  WHERE b.domain_name = s.domain_name AND is_final AND billing_month >= quiet_from)
