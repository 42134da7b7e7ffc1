WITH g AS (
  SELECT c.is_prime_member,
         sum(f.corrected_price)::DOUBLE / count(f.corrected_price) AS avg_spend,
         count(f.transaction_id) AS order_count
  FROM txn_fact f JOIN customer_dim c ON f.customer_id = c.customer_id
  WHERE c.is_prime_member IS NOT NULL
  GROUP BY c.is_prime_member
)
SELECT is_prime_member,
       CASE WHEN is_prime_member THEN 'Prime Members' ELSE 'Non-Prime Members' END AS member_type,
       avg_spend, order_count, order_count * 100.0 / (SELECT sum(order_count) FROM g) AS order_share_pct
FROM g
