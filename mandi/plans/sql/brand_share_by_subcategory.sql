WITH c AS (SELECT p.subcategory, p.brand, sum(f.corrected_price) AS exact
           FROM txn_fact f JOIN product_dim p ON f.product_id = p.product_id
           WHERE p.subcategory IS NOT NULL AND p.brand IS NOT NULL GROUP BY p.subcategory, p.brand),
s AS (SELECT *, sum(exact) OVER (PARTITION BY subcategory)::DOUBLE AS total,
             row_number() OVER (PARTITION BY subcategory ORDER BY exact DESC NULLS LAST, brand) AS brand_rank
      FROM c)
SELECT subcategory, brand, exact::DOUBLE AS revenue,
       CASE WHEN total <> 0 THEN exact::DOUBLE * 100.0 / total END AS share_pct, brand_rank
FROM s
