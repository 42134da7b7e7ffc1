WITH dates AS (SELECT DISTINCT * FROM (
SELECT src_row, CASE WHEN (order_date IS NULL OR order_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL ELSE coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(order_date, '%d-%m-%Y')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%m/%d/%Y')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(order_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(order_date, '%d.%m.%Y')::DATE END) END AS order_date FROM txn_raw
)),
ratings AS (SELECT DISTINCT * FROM (
WITH s AS (SELECT src_row, customer_rating AS raw, lower(regexp_replace(replace(customer_rating, ' stars', ''), '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS t FROM txn_raw),
p AS (SELECT *, string_split(t, '/') AS parts FROM s),
q AS (SELECT *, regexp_replace(parts[1], '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS a, regexp_replace(parts[2], '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS b FROM p)
SELECT src_row,
       CASE WHEN (raw IS NULL OR raw IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL
            WHEN t LIKE '%/%' THEN CASE WHEN len(parts) = 2 AND coalesce(regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND NOT coalesce(regexp_full_match(b, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(a AS DOUBLE) END
            ELSE CASE WHEN coalesce(regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(t AS DOUBLE) END END AS customer_rating
FROM q
)),
latest AS (
  SELECT transaction_id, src_row, customer_id, product_id, return_status FROM txn_raw
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_ts DESC, src_row DESC) = 1),
compared AS (
  SELECT f.transaction_id, unnest([
    {'column_name': 'customer_id', 'stored': f.customer_id, 'sent': l.customer_id},
    {'column_name': 'product_id', 'stored': f.product_id, 'sent': l.product_id},
    {'column_name': 'return_status', 'stored': f.return_status, 'sent': l.return_status},
    {'column_name': 'date_key', 'stored': f.date_key::VARCHAR, 'sent': d.order_date::VARCHAR},
    {'column_name': 'customer_rating', 'stored': f.customer_rating::VARCHAR, 'sent': round(r.customer_rating, 1)::DECIMAL(18, 1)::VARCHAR}
  ], recursive := true)
  FROM txn_fact f JOIN latest l USING (transaction_id) JOIN dates d USING (src_row) JOIN ratings r USING (src_row))
SELECT transaction_id, column_name, stored, sent FROM compared
WHERE sent NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan') AND stored IS DISTINCT FROM sent
