SELECT invoice_id, invoice_num, invoice_date, feature_name, feature_total_price
FROM billing_lines JOIN invoices USING (invoice_id)
WHERE NOT billing_lines.is_deleted AND NOT invoices.is_deleted
  AND customer_type IN ('pbx', 'product_type_b')
