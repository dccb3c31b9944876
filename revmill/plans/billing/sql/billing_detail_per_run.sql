-- uses: billing_runs, monthly_totals_per_run, final_bill_values_per_run
SELECT run, invoice_date, domain_name, customer_id, current_month_total_features,
       ifnull(lost, final_bill) AS final_bill, if_final_bill, prev_month_total,
       if(if_final_bill = 'N',
          (current_month_total_features - prev_month_total)
              * sign(current_month_total_features) * sign(prev_month_total),
          NULL)::DECIMAL(18,2) AS diff_features,
       customer_name
FROM monthly_totals_per_run
JOIN billing_runs USING (run)
LEFT JOIN (SELECT DISTINCT run, invoice_date, domain_name, customer_id, final_bill AS lost
           FROM final_bill_values_per_run WHERE basis <> 'billed')
     USING (run, invoice_date, domain_name, customer_id)
WHERE invoice_date >= owns_from
