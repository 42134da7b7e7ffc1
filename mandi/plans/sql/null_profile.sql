SELECT 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS null_count, (count(*) FILTER (WHERE transaction_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, (count(*) FILTER (WHERE customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count, (count(*) FILTER (WHERE product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS null_count, (count(*) FILTER (WHERE order_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'order_year' AS column_name, count(*) FILTER (WHERE order_year IS NULL) AS null_count, (count(*) FILTER (WHERE order_year IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'order_month' AS column_name, count(*) FILTER (WHERE order_month IS NULL) AS null_count, (count(*) FILTER (WHERE order_month IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_count, (count(*) FILTER (WHERE category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'subcategory' AS column_name, count(*) FILTER (WHERE subcategory IS NULL) AS null_count, (count(*) FILTER (WHERE subcategory IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'brand' AS column_name, count(*) FILTER (WHERE brand IS NULL) AS null_count, (count(*) FILTER (WHERE brand IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'original_price_inr' AS column_name, count(*) FILTER (WHERE original_price_inr IS NULL) AS null_count, (count(*) FILTER (WHERE original_price_inr IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'discount_percent' AS column_name, count(*) FILTER (WHERE discount_percent IS NULL) AS null_count, (count(*) FILTER (WHERE discount_percent IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'final_amount_inr' AS column_name, count(*) FILTER (WHERE final_amount_inr IS NULL) AS null_count, (count(*) FILTER (WHERE final_amount_inr IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'delivery_charges' AS column_name, count(*) FILTER (WHERE delivery_charges IS NULL) AS null_count, (count(*) FILTER (WHERE delivery_charges IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'delivery_days' AS column_name, count(*) FILTER (WHERE delivery_days IS NULL) AS null_count, (count(*) FILTER (WHERE delivery_days IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'payment_method' AS column_name, count(*) FILTER (WHERE payment_method IS NULL) AS null_count, (count(*) FILTER (WHERE payment_method IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'return_status' AS column_name, count(*) FILTER (WHERE return_status IS NULL) AS null_count, (count(*) FILTER (WHERE return_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'customer_rating' AS column_name, count(*) FILTER (WHERE customer_rating IS NULL) AS null_count, (count(*) FILTER (WHERE customer_rating IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'customer_city' AS column_name, count(*) FILTER (WHERE customer_city IS NULL) AS null_count, (count(*) FILTER (WHERE customer_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'customer_state' AS column_name, count(*) FILTER (WHERE customer_state IS NULL) AS null_count, (count(*) FILTER (WHERE customer_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'customer_tier' AS column_name, count(*) FILTER (WHERE customer_tier IS NULL) AS null_count, (count(*) FILTER (WHERE customer_tier IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'customer_spending_tier' AS column_name, count(*) FILTER (WHERE customer_spending_tier IS NULL) AS null_count, (count(*) FILTER (WHERE customer_spending_tier IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'customer_age_group' AS column_name, count(*) FILTER (WHERE customer_age_group IS NULL) AS null_count, (count(*) FILTER (WHERE customer_age_group IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'is_prime_member' AS column_name, count(*) FILTER (WHERE is_prime_member IS NULL) AS null_count, (count(*) FILTER (WHERE is_prime_member IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'is_prime_eligible' AS column_name, count(*) FILTER (WHERE is_prime_eligible IS NULL) AS null_count, (count(*) FILTER (WHERE is_prime_eligible IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'is_festival_sale' AS column_name, count(*) FILTER (WHERE is_festival_sale IS NULL) AS null_count, (count(*) FILTER (WHERE is_festival_sale IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'festival_name' AS column_name, count(*) FILTER (WHERE festival_name IS NULL) AS null_count, (count(*) FILTER (WHERE festival_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'src_file' AS column_name, count(*) FILTER (WHERE src_file IS NULL) AS null_count, (count(*) FILTER (WHERE src_file IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')))::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'src_row' AS column_name, count(*) FILTER (WHERE src_row IS NULL) AS null_count, (0)::BIGINT AS token_count FROM txn_raw
UNION ALL SELECT 'ingest_ts' AS column_name, count(*) FILTER (WHERE ingest_ts IS NULL) AS null_count, (0)::BIGINT AS token_count FROM txn_raw
