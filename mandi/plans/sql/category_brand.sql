WITH k AS (SELECT p.subcategory, p.brand, f.original_price_inr FROM txn_fact f JOIN product_dim p ON f.product_id = p.product_id
           WHERE p.subcategory IS NOT NULL AND p.brand IS NOT NULL),
     c AS (SELECT subcategory, brand, sum(original_price_inr) AS v FROM k GROUP BY ALL),
     g AS (SELECT s.subcategory, b.brand, coalesce(c.v::DOUBLE, 0.0) AS list_value
           FROM (SELECT DISTINCT subcategory FROM k) s CROSS JOIN (SELECT DISTINCT brand FROM k) b
           LEFT JOIN c ON c.subcategory = s.subcategory AND c.brand = b.brand)
SELECT subcategory, brand, list_value FROM g
