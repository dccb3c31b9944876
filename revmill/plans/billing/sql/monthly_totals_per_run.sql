-- uses: billing_runs
WITH counted_invoices AS (
         SELECT billing_runs.*, invoice_id, invoice_num
         FROM billing_runs, invoices
         LEFT JOIN sales_ledger ON sales_ledger.customer_id = invoices.customer_id AND ledger = 'general'
         WHERE NOT is_deleted AND (invoice_num >= 4 OR lower(rtrim(createdbydepartment, ' ')) = 'support')
         QUALIFY NOT counts_once OR row_number() OVER (PARTITION BY run, invoice_id) = 1),
     counted_lines AS (
         SELECT run, date_trunc('month', line.invoice_date)::DATE AS invoice_date,
                trim(lower(line.domain_name), ' ') AS domain_name,
                try_cast(regexp_extract(line.customer_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS customer_id,
                invoice_num, lower(rtrim(customer_name, ' ')) AS name_key, customer_name,
                lower(rtrim(customerinvoicestatus, ' ')) = 'final bill' AS is_final,
                feature_total_price AS price
         FROM billing_lines AS line JOIN counted_invoices USING (invoice_id)
         WHERE NOT is_deleted AND customer_type IN ('pbx', 'product_type_b')
           AND line.invoice_date >= reads_from AND loaded_at < sees_until),
     totals AS (
         SELECT run, invoice_date, domain_name, customer_id, invoice_num, name_key,
                min(customer_name) AS customer_name,
                if(sum(price) < 0, 0, sum(price))::DECIMAL(18,2) AS current_month_total_features,
                sum(if(is_final, price, 0))::DECIMAL(18,2) AS final_bill,
                if(bool_or(is_final), 'Y', 'N') AS if_final_bill
         FROM counted_lines
         GROUP BY ALL)
SELECT * EXCLUDE (name_key),
       lag(current_month_total_features) OVER (
           PARTITION BY run, domain_name, customer_id
           ORDER BY invoice_date, invoice_num NULLS FIRST, name_key NULLS FIRST) AS prev_month_total
FROM totals
