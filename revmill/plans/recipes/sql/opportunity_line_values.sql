SELECT leadid, (product_amount * product_price::DECIMAL(28,2))::DECIMAL(28,2) AS line_value,
       round(line_value)::BIGINT AS rounded_value, line_value::DOUBLE / 30 AS daily_value
FROM opportunities
