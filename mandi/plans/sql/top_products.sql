SELECT (row_number() OVER (ORDER BY revenue DESC, product_id))::INTEGER AS rank, product_id, product_name, revenue
FROM (SELECT p.product_id, p.product_name, sum(f.corrected_price)::DOUBLE AS revenue
      FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key JOIN product_dim p ON f.product_id = p.product_id GROUP BY p.product_id, p.product_name)
ORDER BY rank LIMIT 10
