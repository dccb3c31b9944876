-- uses: subscription_lines
WITH subscriptions AS (
    SELECT min(billing_month) FILTER (is_final) AS left_in,
           date_diff('month', min(billing_month), ifnull(left_in, max(billing_month)))::INTEGER AS tenure
    FROM subscription_lines
    GROUP BY domain_name)
SELECT *, product(1 - churned / at_risk) OVER (ORDER BY tenure_months) AS survival
FROM (SELECT tenure_months, count(*) AS at_risk,
             count(*) FILTER (tenure = tenure_months AND left_in IS NOT NULL) AS churned,
             count(*) FILTER (tenure = tenure_months AND left_in IS NULL) AS censored
      FROM (SELECT DISTINCT tenure AS tenure_months FROM subscriptions)
      JOIN subscriptions ON tenure >= tenure_months
      GROUP BY tenure_months)
