-- uses: subscription_amounts
SELECT bill.domain_name, bill.billing_month, arg_max(paid.amount, paid.billing_month) AS last_paid,
       date_diff('month', max(paid.billing_month), bill.billing_month)::INTEGER AS months_back
FROM subscription_amounts AS bill
LEFT JOIN subscription_amounts AS paid
  ON paid.domain_name = bill.domain_name AND paid.amount > 0
 AND paid.billing_month BETWEEN bill.billing_month - INTERVAL 2 MONTH AND bill.billing_month
GROUP BY 1, 2
