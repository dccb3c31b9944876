-- uses: subscription_lines
SELECT domain_name, billing_month, ifnull(sum(price), 0)::DECIMAL(28,2) AS amount
FROM subscription_lines
GROUP BY ALL
