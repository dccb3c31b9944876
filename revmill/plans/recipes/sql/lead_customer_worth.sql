SELECT leadid, leads.customer_id, nullif(count(customers.accountid), 0) AS accounts,
       sum(estimated_profit)::DECIMAL(28,2) AS profit
FROM leads LEFT JOIN customers ON customers.customer_id = nullif(leads.customer_id, 0)
GROUP BY 1, 2
