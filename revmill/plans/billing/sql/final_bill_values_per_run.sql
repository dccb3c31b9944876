-- uses: monthly_totals_per_run
WITH looked_back AS (
    SELECT bill.run, bill.invoice_date, bill.domain_name, bill.customer_id, bill.invoice_num,
           bill.customer_name, bill.final_bill AS billed_amount,
           max(other.prev_month_total) FILTER (other.invoice_date = bill.invoice_date) AS p0,
           max(other.prev_month_total) FILTER (
               other.if_final_bill = 'N' AND other.invoice_date = bill.invoice_date - INTERVAL 1 MONTH) AS p1,
           max(other.prev_month_total) FILTER (
               other.if_final_bill = 'N' AND other.invoice_date = bill.invoice_date - INTERVAL 2 MONTH) AS p2
    FROM monthly_totals_per_run AS bill
    LEFT JOIN monthly_totals_per_run AS other USING (run, domain_name, customer_id)
    WHERE bill.if_final_bill = 'Y'
    GROUP BY ALL)
SELECT * EXCLUDE (p0, p1, p2, basis),
       CASE basis WHEN 'p0' THEN p0 WHEN 'p1' THEN p1 WHEN 'p2' THEN p2 ELSE billed_amount END AS final_bill,
       basis
FROM (SELECT *, CASE WHEN p0 IS NULL THEN 'billed' WHEN p0 > 0 THEN 'p0' WHEN p1 > 0 THEN 'p1'
                     WHEN p2 > 0 THEN 'p2' ELSE 'billed' END AS basis
      FROM looked_back)
