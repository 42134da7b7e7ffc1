WITH c AS (
  SELECT d.year, p.category, sum(f.corrected_price) AS exact
  FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key JOIN product_dim p ON f.product_id = p.product_id
  WHERE p.category IS NOT NULL GROUP BY d.year, p.category)
SELECT year, category, exact::DOUBLE AS revenue,
       exact::DOUBLE * 100.0 / (sum(exact) OVER (PARTITION BY year))::DOUBLE AS share_pct
FROM c
