WITH s AS (SELECT src_row, product_id, original_price_inr AS raw, regexp_replace(replace(replace(replace(replace(original_price_inr, 'Rs ', ''), '₹', ''), ',', ''), 'Price on Request', ''), '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM txn_raw),
p AS (SELECT src_row, product_id, CASE WHEN (raw IS NULL OR raw IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL ELSE CASE WHEN coalesce(regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(t AS DOUBLE) END END AS p FROM s),
m AS (SELECT product_id, median(p) AS m FROM p WHERE product_id IS NOT NULL AND p IS NOT NULL GROUP BY product_id)
SELECT p.src_row, p.product_id, p.p AS original_price,
       CASE WHEN p.p > 9 * m.m AND p.p < 20 * m.m THEN p.p / 10
            WHEN p.p > 90 * m.m AND p.p < 200 * m.m THEN p.p / 100
            WHEN p.p > 900 * m.m AND p.p < 2000 * m.m THEN p.p / 1000
            ELSE p.p END AS corrected_price
FROM p LEFT JOIN m ON p.product_id = m.product_id
