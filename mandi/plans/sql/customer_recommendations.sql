WITH p AS (
  SELECT f.customer_id, sum(f.corrected_price)::DOUBLE AS total_spend,
         sum(f.corrected_price)::DOUBLE / count(f.corrected_price) AS avg_spend,
         count(f.transaction_id) AS orders, bool_or(c.is_prime_member) AS is_prime_member
  FROM txn_fact f JOIN customer_dim c ON f.customer_id = c.customer_id
  GROUP BY f.customer_id
)
SELECT customer_id, total_spend, avg_spend, orders, is_prime_member,
       CASE WHEN coalesce(is_prime_member, false) AND avg_spend > 50000 THEN 'PRIME_HIGH'
            WHEN coalesce(is_prime_member, false) THEN 'PRIME_ENGAGE'
            WHEN avg_spend > 30000 THEN 'CONVERT' ELSE 'TRIAL' END AS recommendation
FROM p
