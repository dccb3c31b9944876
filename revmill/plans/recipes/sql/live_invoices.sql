SELECT invoice_id, customer_id IS NOT NULL AS has_customer, invoice_num IS NULL AS is_unnumbered
FROM invoices WHERE is_deleted IS FALSE
