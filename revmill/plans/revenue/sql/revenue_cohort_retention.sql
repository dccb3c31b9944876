-- uses: subscription_calendar
SELECT *, paying / first(paying) OVER cohort AS subscription_retention,
       revenue::DOUBLE / (first(revenue) OVER cohort)::DOUBLE AS revenue_retention
FROM (SELECT cohort_month, date_diff('month', cohort_month, billing_month)::INTEGER AS months_since,
             count(*) FILTER (revenue > 0) AS paying, sum(revenue)::DECIMAL(28,2) AS revenue
      FROM subscription_calendar
      WHERE billing_month >= cohort_month
      GROUP BY 1, 2)
WINDOW cohort AS (PARTITION BY cohort_month ORDER BY months_since)
