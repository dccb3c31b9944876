-- uses: billing_detail
SELECT invoice_date, movement,
       (row_number() OVER (PARTITION BY invoice_date, movement
                           ORDER BY amount DESC, customer_id))::INTEGER AS place,
       customer_id, amount::DECIMAL(28,2) AS amount
FROM (SELECT invoice_date, customer_id, if(sum(diff_features) > 0, 'expansion', 'contraction') AS movement,
             abs(sum(diff_features)) AS amount
      FROM billing_detail GROUP BY 1, 2
      UNION ALL
      SELECT invoice_date, customer_id, 'churn', sum(final_bill)
      FROM billing_detail WHERE if_final_bill = 'Y' GROUP BY 1, 2)
WHERE customer_id IS NOT NULL AND amount > 0
QUALIFY place <= 10
