SELECT customer_ids, interaction, interaction_at, duration,
       ifnull(direction, 'NONE') AS direction,
       if(interaction = 'email', 'Sent', status) AS status,
       phone_number, admin_user_name, department, from_email, to_email
FROM interactions
WHERE products = 'lead - product_a'
  AND customer_ids IN (
      SELECT customer_ids
      FROM (SELECT customer_ids, unnest(string_split(customer_ids, ',')) AS piece
            FROM interactions WHERE customer_ids <> '')
      JOIN leads ON leadid = trim(piece, ' ')
      WHERE product = 'product_a' AND strftime(date_entered, '%Y-%m') = '2026-02')
