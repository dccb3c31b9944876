-- uses: subscription_lines, subscription_amounts
WITH held AS (SELECT domain_name, billing_month, feature_name, ifnull(sum(price), 0) AS earned
              FROM subscription_lines WHERE feature_name IS NOT NULL GROUP BY ALL),
     cells AS (
         SELECT billing_month, feature_name, earned, lag(earned) OVER months AS earned_before,
                lag(billing_month) OVER months = billing_month - INTERVAL 1 MONTH AS follows_on
         FROM subscription_amounts
         JOIN (SELECT DISTINCT feature_name FROM held) ON true
         LEFT JOIN held USING (domain_name, billing_month, feature_name)
         WINDOW months AS (PARTITION BY domain_name, feature_name ORDER BY billing_month))
SELECT billing_month, feature_name, count(earned) AS holders, holders / count(*) AS adoption_rate,
       count(earned) FILTER (follows_on AND earned_before IS NULL) AS added,
       count(earned_before) FILTER (follows_on AND earned IS NULL) AS dropped,
       ifnull(sum(earned), 0)::DECIMAL(28,2) AS revenue
FROM cells
GROUP BY 1, 2
HAVING holders + dropped > 0
