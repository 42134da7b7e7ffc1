SELECT transaction_id, 'NULL_KEY' AS reason FROM txn_fact
WHERE transaction_id IS NULL OR date_key IS NULL OR customer_id IS NULL OR product_id IS NULL
UNION ALL
SELECT transaction_id, 'NULL_PRICE' FROM txn_fact WHERE corrected_price IS NULL
UNION ALL
SELECT transaction_id, 'DUPLICATE_ID' FROM txn_fact
WHERE transaction_id IN (SELECT transaction_id FROM txn_fact WHERE transaction_id IS NOT NULL
                         GROUP BY transaction_id HAVING count(*) > 1)
UNION ALL
SELECT transaction_id, 'MISSING_DATE' FROM txn_fact
WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM time_dim WHERE date_key IS NOT NULL)
UNION ALL
SELECT transaction_id, 'MISSING_CUSTOMER' FROM txn_fact
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_dim WHERE customer_id IS NOT NULL)
UNION ALL
SELECT transaction_id, 'MISSING_PRODUCT' FROM txn_fact
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_dim WHERE product_id IS NOT NULL)
