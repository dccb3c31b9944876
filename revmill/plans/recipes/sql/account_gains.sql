SELECT accountid, estimated_profit,
       if(estimated_profit < 0, 0, estimated_profit)::DECIMAL(18,2) AS gain
FROM customers
