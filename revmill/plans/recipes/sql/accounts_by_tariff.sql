SELECT groupcategory, account_group, count(*) AS accounts
FROM customers WHERE is_temporary = 0 GROUP BY ALL
