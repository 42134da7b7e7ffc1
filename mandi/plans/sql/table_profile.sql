SELECT 'txn_raw' AS table_name, count(*) AS row_count, 29::INTEGER AS column_count FROM txn_raw
UNION ALL SELECT 'catalog_feed' AS table_name, count(*) AS row_count, 12::INTEGER AS column_count FROM catalog_feed
UNION ALL SELECT 'product_dim' AS table_name, count(*) AS row_count, 11::INTEGER AS column_count FROM product_dim
UNION ALL SELECT 'customer_dim' AS table_name, count(*) AS row_count, 7::INTEGER AS column_count FROM customer_dim
UNION ALL SELECT 'time_dim' AS table_name, count(*) AS row_count, 10::INTEGER AS column_count FROM time_dim
UNION ALL SELECT 'txn_fact' AS table_name, count(*) AS row_count, 11::INTEGER AS column_count FROM txn_fact
