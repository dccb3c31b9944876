SELECT * FROM opportunities
WHERE opportunity_mid_status NOT IN ('SetupEnded', 'Support_Sale', 'Failed')
  AND (product_type_c = 'features' OR product_amount > 1)
