WITH dates AS (SELECT DISTINCT * FROM (
SELECT src_row, CASE WHEN (order_date IS NULL OR order_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL ELSE coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(order_date, '%d-%m-%Y')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%m/%d/%Y')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(order_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(order_date, '%d.%m.%Y')::DATE END) END AS order_date FROM txn_raw
)),
amounts AS (
  SELECT DISTINCT ON (src_row) src_row,
         CASE WHEN final_amount_inr NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan') AND coalesce(regexp_full_match(regexp_replace(final_amount_inr, '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
              THEN TRY_CAST(regexp_replace(final_amount_inr, '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(38, 8)) END AS amount
  FROM txn_raw)
SELECT order_date, count(*) AS orders, coalesce(sum(amount), 0)::DOUBLE AS sales
FROM dates JOIN amounts USING (src_row)
WHERE order_date IS NOT NULL
GROUP BY order_date
