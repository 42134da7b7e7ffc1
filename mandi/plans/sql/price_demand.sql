SELECT p.subcategory, d.year, sum(f.corrected_price)::DOUBLE / count(f.corrected_price) AS avg_price, count(*) AS demand
FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key JOIN product_dim p ON f.product_id = p.product_id WHERE p.subcategory IS NOT NULL GROUP BY p.subcategory, d.year
