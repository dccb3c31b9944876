-- uses: staged_leads
WITH offered AS (
    SELECT leadid, product, estimated_profit, opportunity_mid_status AS state,
           if(product <> 'product_a' AND NOT is_deleted AND product_type_c = 'features',
              product_amount * product_price::DECIMAL(28,2), NULL) AS worth
    FROM staged_leads
    LEFT JOIN opportunities USING (leadid)
    LEFT JOIN customers USING (accountid))
SELECT leadid,
       ifnull(sum(estimated_profit) FILTER (product = 'product_a'),
              sum(worth) FILTER (state IN ('SetupEnded', 'Support_Sale')))::DECIMAL(18,2) AS opportunity_sale,
       (sum(worth) FILTER (state = 'Failed'))::DECIMAL(28,2) AS opportunity_failed,
       (sum(worth) FILTER (state NOT IN ('SetupEnded', 'Support_Sale', 'Failed')))::DECIMAL(28,2)
           AS open_opportunity
FROM offered
GROUP BY leadid
