WITH c AS (SELECT d.year, d.month, sum(f.corrected_price)::DOUBLE AS sales FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key GROUP BY d.year, d.month)
SELECT * FROM c WHERE year IN (SELECT DISTINCT year FROM c ORDER BY year DESC LIMIT 6)
