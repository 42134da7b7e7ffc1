SELECT DISTINCT 'state' AS option, state AS value FROM customer_dim WHERE state IS NOT NULL
UNION SELECT DISTINCT 'segment', customer_segment FROM customer_dim WHERE customer_segment IS NOT NULL
UNION SELECT DISTINCT 'category', category FROM product_dim WHERE category IS NOT NULL
UNION SELECT DISTINCT 'year', d.year::VARCHAR FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key
