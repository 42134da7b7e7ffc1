WITH k AS (SELECT *,
         CASE WHEN (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL ELSE customer_id END AS kc,
         CASE WHEN (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL ELSE product_id END AS kp,
         CASE WHEN (order_date IS NULL OR order_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL ELSE order_date END AS kd,
         CASE WHEN (final_amount_inr IS NULL OR final_amount_inr IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL
              WHEN coalesce(regexp_full_match(regexp_replace(final_amount_inr, '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'n:' || (TRY_CAST(regexp_replace(final_amount_inr, '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) + 0.0)::VARCHAR
              ELSE 't:' || final_amount_inr END AS ka
  FROM txn_raw),
g AS (SELECT kc, kp, kd, ka, count(*) AS group_size FROM k WHERE kc IS NOT NULL AND kp IS NOT NULL AND kd IS NOT NULL AND ka IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT k.src_row, k.transaction_id, k.customer_id, k.product_id, k.order_date, k.final_amount_inr, g.group_size,
       CASE WHEN g.group_size >= 5 THEN 'Genuine Bulk Order' ELSE 'Data Error Duplicate' END AS duplicate_type
FROM k JOIN g ON k.kc = g.kc AND k.kp = g.kp AND k.kd = g.kd AND k.ka = g.ka
