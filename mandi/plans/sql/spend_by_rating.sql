SELECT f.customer_rating::DOUBLE AS customer_rating, sum(f.corrected_price)::DOUBLE / count(f.corrected_price) AS avg_spend
FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key JOIN customer_dim c ON f.customer_id = c.customer_id JOIN product_dim p ON f.product_id = p.product_id WHERE f.customer_rating IS NOT NULL GROUP BY f.customer_rating
