SELECT DISTINCT ON (customer_id) customer_id, accountid, estimated_profit
FROM customers ORDER BY estimated_profit DESC NULLS LAST, accountid
