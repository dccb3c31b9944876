SELECT customer_id, count(*) FILTER (is_temporary = 0) AS lasting_accounts,
       count(*) FILTER (is_temporary = 1) AS temporary_accounts,
       (sum(estimated_profit) FILTER (is_temporary = 0))::DECIMAL(28,2) AS lasting_profit
FROM customers GROUP BY customer_id
