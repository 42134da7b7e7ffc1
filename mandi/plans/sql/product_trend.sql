WITH k AS (SELECT p.brand, p.subcategory, d.year, f.corrected_price FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key JOIN product_dim p ON f.product_id = p.product_id
           WHERE p.brand IS NOT NULL AND p.subcategory IS NOT NULL),
     c AS (SELECT brand, subcategory, year, sum(corrected_price)::DOUBLE AS s FROM k GROUP BY ALL)
SELECT pr.brand, pr.subcategory, y.year, coalesce(c.s, 0.0) AS sales
FROM (SELECT DISTINCT brand, subcategory FROM k) pr CROSS JOIN (SELECT DISTINCT year FROM k) y
LEFT JOIN c ON c.brand = pr.brand AND c.subcategory = pr.subcategory AND c.year = y.year
