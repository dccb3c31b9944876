SELECT invoice_id, (sum(price) FILTER (price > 0))::DECIMAL(28,2) AS charged,
       (sum(price) FILTER (price < 0))::DECIMAL(28,2) AS refunded,
       ifnull(sum(price) FILTER (lower(rtrim(customerinvoicestatus, ' ')) = 'final bill'), 0)::DECIMAL(28,2)
           AS final_bill
FROM (SELECT *, feature_total_price AS price FROM billing_lines) GROUP BY invoice_id
