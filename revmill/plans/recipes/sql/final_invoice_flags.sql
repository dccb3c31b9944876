SELECT invoice_id,
       max(if(lower(rtrim(customerinvoicestatus, ' ')) = 'final bill', 'Y', 'N')) AS if_final_bill
FROM billing_lines GROUP BY invoice_id
