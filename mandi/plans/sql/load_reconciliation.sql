WITH dates AS (SELECT DISTINCT * FROM (
SELECT src_row, CASE WHEN (order_date IS NULL OR order_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL ELSE coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(order_date, '%d-%m-%Y')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%m/%d/%Y')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(order_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(order_date, '%d.%m.%Y')::DATE END) END AS order_date FROM txn_raw
)),
prices AS (SELECT DISTINCT src_row, original_price_inr AS price FROM (
WITH s AS (SELECT src_row, original_price_inr AS raw, regexp_replace(replace(replace(replace(replace(original_price_inr, 'Rs ', ''), '₹', ''), ',', ''), 'Price on Request', ''), '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM txn_raw)
SELECT src_row, CASE WHEN (raw IS NULL OR raw IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL ELSE CASE WHEN coalesce(regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(t AS DOUBLE) END END AS original_price_inr FROM s
)),
ratings AS (SELECT DISTINCT src_row, customer_rating AS rating FROM (
WITH s AS (SELECT src_row, customer_rating AS raw, lower(regexp_replace(replace(customer_rating, ' stars', ''), '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS t FROM txn_raw),
p AS (SELECT *, string_split(t, '/') AS parts FROM s),
q AS (SELECT *, regexp_replace(parts[1], '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS a, regexp_replace(parts[2], '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS b FROM p)
SELECT src_row,
       CASE WHEN (raw IS NULL OR raw IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL
            WHEN t LIKE '%/%' THEN CASE WHEN len(parts) = 2 AND coalesce(regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND NOT coalesce(regexp_full_match(b, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(a AS DOUBLE) END
            ELSE CASE WHEN coalesce(regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(t AS DOUBLE) END END AS customer_rating
FROM q
)),
kept AS (SELECT DISTINCT src_row FROM (
WITH k AS (SELECT *,
         CASE WHEN (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL ELSE customer_id END AS kc,
         CASE WHEN (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL ELSE product_id END AS kp,
         CASE WHEN (order_date IS NULL OR order_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL ELSE order_date END AS kd,
         CASE WHEN (final_amount_inr IS NULL OR final_amount_inr IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL
              WHEN coalesce(regexp_full_match(regexp_replace(final_amount_inr, '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'n:' || (TRY_CAST(regexp_replace(final_amount_inr, '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) + 0.0)::VARCHAR
              ELSE 't:' || final_amount_inr END AS ka
  FROM txn_raw),
e AS (SELECT kc, kp, kd, ka FROM k WHERE kc IS NOT NULL AND kp IS NOT NULL AND kd IS NOT NULL AND ka IS NOT NULL GROUP BY ALL HAVING count(*) BETWEEN 2 AND 4)
SELECT k.transaction_id, k.customer_id, k.product_id, k.order_date, k.order_year, k.order_month, k.category, k.subcategory, k.brand, k.original_price_inr, k.discount_percent, k.final_amount_inr, k.delivery_charges, k.delivery_days, k.payment_method, k.return_status, k.customer_rating, k.customer_city, k.customer_state, k.customer_tier, k.customer_spending_tier, k.customer_age_group, k.is_prime_member, k.is_prime_eligible, k.is_festival_sale, k.festival_name, k.src_file, k.src_row, k.ingest_ts
FROM k LEFT JOIN e ON k.kc = e.kc AND k.kp = e.kp AND k.kd = e.kd AND k.ka = e.ka
WHERE e.kc IS NULL
)),
known AS (SELECT product_id FROM product_dim UNION SELECT product_id FROM catalog_feed WHERE length(product_name) <= 255),
discounts AS (
  SELECT *, CASE WHEN discount_percent NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan') AND coalesce(regexp_full_match(regexp_replace(discount_percent, '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
                 THEN TRY_CAST(regexp_replace(discount_percent, '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS discount
  FROM txn_raw),
checked AS (
  SELECT l.src_file, l.src_row, l.transaction_id,
         CASE WHEN src_row NOT IN (SELECT src_row FROM kept) THEN 'ERROR_DUPLICATE'
              WHEN order_date IS NULL THEN 'NO_DATE'
              WHEN l.transaction_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan') OR coalesce(l.customer_id, '') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan') OR coalesce(l.product_id, '') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan') THEN 'NO_KEY'
              WHEN l.product_id NOT IN (SELECT product_id FROM known) THEN 'UNKNOWN_PRODUCT'
              WHEN price IS NULL THEN 'NO_PRICE'
              WHEN round(price, 2) > 99999999.99 OR round(discount, 2) > 99.99 OR round(rating, 1) > 9.9 THEN 'TOO_LARGE'
              WHEN l.transaction_id IN (SELECT transaction_id FROM txn_fact) THEN 'ALREADY_LOADED' END AS outcome
  FROM (SELECT * EXCLUDE (order_date) FROM discounts) l JOIN dates USING (src_row) JOIN prices USING (src_row) JOIN ratings USING (src_row)),
placed AS (
  SELECT src_file, coalesce(outcome, CASE WHEN row_number() OVER (PARTITION BY transaction_id, outcome ORDER BY src_row) = 1
                                          THEN 'NEW' ELSE 'REPEATED_ID' END) AS outcome
  FROM checked)
SELECT src_file, outcome, count(*) AS lines FROM placed GROUP BY ALL
