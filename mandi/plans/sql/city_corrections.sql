WITH cities AS (SELECT DISTINCT * FROM (
WITH s AS (SELECT src_row, customer_city AS raw, lower(regexp_replace(customer_city, '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS t0 FROM txn_raw),
a AS (SELECT *, CASE WHEN t0 LIKE '%/%' THEN regexp_replace(string_split(t0, '/')[1], '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') ELSE t0 END AS t FROM s),
m AS (SELECT *, CASE WHEN t IN ('bangalore', 'bengaluru', 'banglore', 'bengalore') THEN 'Bengaluru' WHEN t IN ('mumbai', 'bombay', 'bambai', 'mumba') THEN 'Mumbai' WHEN t IN ('delhi', 'new delhi', 'delhi ncr') THEN 'Delhi' WHEN t IN ('chenai', 'madras') THEN 'Chennai' WHEN t IN ('calcutta') THEN 'Kolkata' ELSE t END AS mapped FROM a)
SELECT src_row, CASE WHEN (raw IS NULL OR raw IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(mapped), '(\pL+|\PL+)'), lambda w: upper(w[1]) || lower(w[2:])), '') END AS customer_city FROM m
)),
used AS (
  SELECT DISTINCT c.customer_city AS spelling, l.customer_id, h.city AS home
  FROM cities c JOIN txn_raw l USING (src_row) JOIN customer_dim h ON h.customer_id = l.customer_id
  WHERE c.customer_city IS NOT NULL AND h.city IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM customer_dim k WHERE k.city = c.customer_city)),
counts AS (SELECT spelling, home, count(*) AS n FROM used GROUP BY spelling, home)
SELECT spelling, home AS suggested_city, (sum(n) OVER (PARTITION BY spelling))::BIGINT AS customers,
       100.0::DOUBLE * n / sum(n) OVER (PARTITION BY spelling) AS share_pct
FROM counts
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY n DESC, home) = 1
