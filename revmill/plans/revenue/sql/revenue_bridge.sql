-- uses: subscription_calendar
SELECT billing_month, sum(earlier)::DECIMAL(28,2) AS opening,
       sum(if(billing_month = cohort_month, revenue, 0))::DECIMAL(28,2) AS new_revenue,
       sum(if(billing_month > cohort_month AND earlier = 0, revenue, 0))::DECIMAL(28,2) AS reactivated,
       sum(if(earlier > 0, greatest(revenue - earlier, 0), 0))::DECIMAL(28,2) AS expansion,
       sum(if(revenue > 0, greatest(earlier - revenue, 0), 0))::DECIMAL(28,2) AS contraction,
       sum(if(revenue = 0, earlier, 0))::DECIMAL(28,2) AS lost,
       sum(revenue)::DECIMAL(28,2) AS closing
FROM (SELECT *, lag(revenue, 1, 0) OVER (PARTITION BY domain_name ORDER BY billing_month) AS earlier
      FROM subscription_calendar)
GROUP BY billing_month
