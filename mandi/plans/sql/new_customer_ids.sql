SELECT customer_id, min(src_row) AS first_src_row, count(*) AS line_count
FROM txn_raw WHERE NOT (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan'))
  AND customer_id NOT IN (SELECT customer_id FROM customer_dim WHERE customer_id IS NOT NULL)
GROUP BY customer_id
