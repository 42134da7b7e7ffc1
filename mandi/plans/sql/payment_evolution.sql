WITH k AS (SELECT d.year, f.payment_method FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key WHERE f.payment_method IS NOT NULL),
     c AS (SELECT year, payment_method, count(*) AS n FROM k GROUP BY ALL)
SELECT y.year, m.payment_method, coalesce(c.n, 0) AS transactions
FROM (SELECT DISTINCT year FROM k) y CROSS JOIN (SELECT DISTINCT payment_method FROM k) m
LEFT JOIN c ON c.year = y.year AND c.payment_method = m.payment_method
