SELECT src_row,
       coalesce(lower(regexp_replace(is_prime_member, '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true', '1', 'yes', 'y', 't'), false) AS is_prime_member,
       coalesce(lower(regexp_replace(is_prime_eligible, '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true', '1', 'yes', 'y', 't'), false) AS is_prime_eligible,
       coalesce(lower(regexp_replace(is_festival_sale, '^[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[[:space:]\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true', '1', 'yes', 'y', 't'), false) AS is_festival_sale
FROM txn_raw
