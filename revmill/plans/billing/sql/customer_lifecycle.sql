-- uses: billing_detail
SELECT invoice_date, count(DISTINCT customer_id) AS billed_customers,
       count(DISTINCT customer_id) FILTER (prev_month_total IS NULL) AS new_customers,
       count(DISTINCT customer_id) FILTER (diff_features > 0) AS expanding_customers,
       count(DISTINCT customer_id) FILTER (diff_features < 0) AS contracting_customers,
       count(DISTINCT customer_id) FILTER (if_final_bill = 'Y') AS churned_customers
FROM billing_detail
GROUP BY invoice_date
