WITH s AS (SELECT src_row, original_price_inr AS raw, regexp_replace(replace(replace(replace(replace(original_price_inr, 'Rs ', ''), '₹', ''), ',', ''), 'Price on Request', ''), '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM txn_raw)
SELECT src_row, CASE WHEN (raw IS NULL OR raw IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL ELSE CASE WHEN coalesce(regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(t AS DOUBLE) END END AS original_price_inr FROM s
