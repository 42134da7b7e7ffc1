SELECT product_id, count(*) AS line_count
FROM txn_raw WHERE NOT (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan'))
  AND product_id NOT IN (SELECT product_id FROM product_dim WHERE product_id IS NOT NULL)
  AND product_id NOT IN (SELECT product_id FROM catalog_feed WHERE product_id IS NOT NULL)
GROUP BY product_id
