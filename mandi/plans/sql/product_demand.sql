SELECT (row_number() OVER (ORDER BY sales_count DESC, product_id))::INTEGER AS rank, product_id, product_name, sales_count
FROM (SELECT p.product_id, p.product_name, count(f.transaction_id) AS sales_count
      FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key JOIN product_dim p ON f.product_id = p.product_id GROUP BY p.product_id, p.product_name)
ORDER BY rank LIMIT 10
