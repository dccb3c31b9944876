SELECT customer_id, string_agg(DISTINCT account_group, ',' ORDER BY account_group) AS account_group,
       string_agg(DISTINCT groupcategory, ',' ORDER BY groupcategory) AS groupcategory
FROM customers GROUP BY customer_id
