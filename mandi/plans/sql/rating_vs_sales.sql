SELECT p.product_id, p.product_name,
       sum(f.customer_rating)::DOUBLE / count(f.customer_rating) AS avg_rating, count(*) AS total_sales
FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key JOIN product_dim p ON f.product_id = p.product_id GROUP BY p.product_id, p.product_name
