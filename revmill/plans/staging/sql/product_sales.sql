-- uses: staged_leads
WITH accounts AS (SELECT * FROM customers WHERE customer_id <> 0),
     cloud AS (SELECT * FROM sales_ledger WHERE ledger = 'cloud' AND saley_n = 'Yes'),
     sim AS (SELECT * FROM sales_ledger WHERE ledger = 'sim')
SELECT leadid, if(buyer <> 0, 'Yes', 'No') AS has_sale,
       if(buyer = 0, 0, CASE product
           WHEN 'product_a' THEN (SELECT sum(if(is_temporary = 0, 1, 0)) FROM accounts WHERE customer_id = buyer)
           WHEN 'product_b' THEN (SELECT count(*) FROM cloud WHERE customer_id = buyer)
           WHEN 'product_c' THEN (SELECT sum(1) FROM sim WHERE customer_id = buyer)
           ELSE 1 END)::BIGINT AS total_sales,
       (SELECT count(*) FROM accounts WHERE customer_id = buyer AND is_temporary = 1) AS temp_sales,
       ifnull((SELECT string_agg(DISTINCT sales_group, ',' ORDER BY sales_group)
               FROM cloud WHERE customer_id = buyer),
              (SELECT string_agg(DISTINCT account_group, ',' ORDER BY account_group)
               FROM accounts WHERE customer_id = buyer)) AS sales_group,
       (SELECT string_agg(DISTINCT groupcategory, ',' ORDER BY groupcategory)
        FROM accounts WHERE customer_id = buyer) AS group_category
FROM (SELECT leadid, product, customer_id AS buyer FROM staged_leads)
