SELECT leadid, count(*) AS opportunities,
       (sum(worth) FILTER (state IN ('SetupEnded', 'Support_Sale')))::DECIMAL(28,2) AS won,
       (sum(worth) FILTER (state = 'Failed'))::DECIMAL(28,2) AS failed,
       (sum(worth) FILTER (state NOT IN ('SetupEnded', 'Support_Sale', 'Failed')))::DECIMAL(28,2) AS open
FROM (SELECT leadid, opportunity_mid_status AS state,
             if(NOT is_deleted AND product_type_c = 'features',
                product_amount * product_price::DECIMAL(28,2), NULL) AS worth
      FROM opportunities)
GROUP BY leadid
