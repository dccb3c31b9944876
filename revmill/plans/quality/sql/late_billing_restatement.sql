SELECT *, (sum(amount) OVER (PARTITION BY invoice_month ORDER BY months_late))::DECIMAL(28,2) AS restated_total,
       months_late > 6 AS missed_by_refresh
FROM (SELECT date_trunc('month', invoice_date)::DATE AS invoice_month,
             greatest(date_diff('month', invoice_date, loaded_at), 0)::INTEGER AS months_late,
             count(*) AS line_count, ifnull(sum(feature_total_price), 0)::DECIMAL(28,2) AS amount
      FROM billing_lines
      WHERE NOT is_deleted AND invoice_date IS NOT NULL
      GROUP BY 1, 2)
