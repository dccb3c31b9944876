-- uses: subscription_amounts
-- Every subscription in every month of the whole history, billed or not.
SELECT domain_name, billing_month, greatest(amount, 0) AS revenue,
       min(billing_month) FILTER (amount > 0) OVER (PARTITION BY domain_name) AS cohort_month
FROM (SELECT DISTINCT domain_name FROM subscription_amounts)
JOIN (SELECT unnest(generate_series(min(billing_month), max(billing_month), INTERVAL 1 MONTH))::DATE
                 AS billing_month
      FROM subscription_amounts) ON true
LEFT JOIN subscription_amounts USING (domain_name, billing_month)
