WITH s AS (SELECT src_row, payment_method AS raw, lower(regexp_replace(payment_method, '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS t FROM txn_raw)
SELECT src_row, CASE WHEN (raw IS NULL OR raw IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL ELSE CASE WHEN t IN ('upi', 'phonepe', 'google pay') THEN 'UPI' WHEN t IN ('credit card', 'credit_card', 'cc', 'debit card') THEN 'Card' WHEN t IN ('cash on delivery', 'cod', 'wallet', 'c.o.d', 'bnpl') THEN 'Cash' WHEN t IN ('net banking') THEN 'Net Banking' ELSE array_to_string(list_transform(regexp_extract_all(lower(t), '(\pL+|\PL+)'), lambda w: upper(w[1]) || lower(w[2:])), '') END END AS payment_method FROM s
