-- uses: subscription_calendar
SELECT *, (date_diff('month', lag(last_month) OVER (PARTITION BY domain_name ORDER BY first_month),
                     first_month) - 1)::INTEGER AS gap_before
FROM (SELECT domain_name, min(billing_month) AS first_month, max(billing_month) AS last_month,
             count(*)::INTEGER AS month_count, sum(revenue)::DECIMAL(28,2) AS revenue
      FROM (SELECT *, count(*) FILTER (revenue = 0)
                          OVER (PARTITION BY domain_name ORDER BY billing_month) AS unpaid_so_far
            FROM subscription_calendar)
      WHERE revenue > 0
      GROUP BY domain_name, unpaid_so_far)
