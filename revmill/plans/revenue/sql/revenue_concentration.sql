SELECT customer_id, revenue, place, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * overall THEN 'A'
            WHEN so_far - revenue < 0.95 * overall THEN 'B' ELSE 'C' END AS revenue_class
FROM (SELECT *, row_number() OVER ranking AS place, sum(revenue) OVER ranking AS so_far,
             sum(revenue) OVER () AS overall
      FROM (SELECT invoices.customer_id, sum(feature_total_price)::DECIMAL(28,2) AS revenue
            FROM billing_lines JOIN invoices USING (invoice_id)
            WHERE invoice_date >= DATE '2025-02-26'
              AND NOT billing_lines.is_deleted AND NOT invoices.is_deleted
            GROUP BY 1)
      WHERE customer_id IS NOT NULL AND revenue > 0
      WINDOW ranking AS (ORDER BY revenue DESC, customer_id))
