SELECT (row_number() OVER (ORDER BY sales DESC, brand))::INTEGER AS rank, brand, sales
FROM (SELECT p.brand, sum(f.corrected_price)::DOUBLE AS sales FROM txn_fact f JOIN product_dim p ON f.product_id = p.product_id WHERE p.brand IS NOT NULL GROUP BY p.brand)
ORDER BY rank LIMIT 10
