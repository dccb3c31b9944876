-- uses: subscription_amounts
SELECT domain_name, billing_month, amount, usual::DOUBLE AS baseline,
       if(amount > usual, 'spike', 'drop') AS anomaly
FROM (SELECT bill.*, median(earlier.amount::DECIMAL(28,3)) AS usual
      FROM subscription_amounts AS bill
      JOIN subscription_amounts AS earlier USING (domain_name)
      WHERE date_diff('month', earlier.billing_month, bill.billing_month) BETWEEN 1 AND 6
      GROUP BY ALL
      HAVING count(*) >= 3)
WHERE usual > 0 AND (amount > 3 * usual OR 3 * amount < usual)
