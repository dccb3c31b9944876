-- uses: billing_detail_per_run
SELECT * EXCLUDE (run)
FROM billing_detail_per_run
WHERE run = if(invoice_date < DATE '2025-08-01', 'earlier', 'today')
