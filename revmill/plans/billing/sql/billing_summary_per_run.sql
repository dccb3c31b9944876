-- uses: billing_detail_per_run
SELECT run, invoice_date, staying AS total_features, leaving AS final_bill,
       moved AS total_features_difference,
       (moved - leaving)::DECIMAL(28,2) AS feature_diff_minus_final_bill,
       shrunk AS total_decreasing_features
FROM (SELECT run, invoice_date,
             sum(if(if_final_bill = 'N', current_month_total_features, 0))::DECIMAL(28,2) AS staying,
             sum(if(if_final_bill = 'Y', final_bill, 0))::DECIMAL(28,2) AS leaving,
             sum(diff_features)::DECIMAL(28,2) AS moved,
             (sum(diff_features) FILTER (diff_features < 0))::DECIMAL(28,2) AS shrunk
      FROM billing_detail_per_run
      GROUP BY ALL)
