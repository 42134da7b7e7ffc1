WITH s AS (SELECT src_row, delivery_days AS raw, lower(regexp_replace(delivery_days, '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS t FROM txn_raw),
r AS (SELECT *, list_transform(regexp_extract_all(t, '[0-9]+'), lambda x: TRY_CAST(x AS BIGINT)) AS runs FROM s),
d AS (SELECT *, CASE WHEN t LIKE '%same%' THEN 0.0 WHEN len(runs) >= 2 THEN (runs[1]::DOUBLE + runs[2]::DOUBLE) / 2
                     WHEN len(runs) = 1 THEN runs[1]::DOUBLE END AS days FROM r)
SELECT src_row, CASE WHEN (raw IS NULL OR raw IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL WHEN days BETWEEN 0 AND 30 THEN days END AS delivery_days FROM d
