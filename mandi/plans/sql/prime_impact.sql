SELECT c.is_prime_member, sum(f.corrected_price)::DOUBLE / count(f.corrected_price) AS avg_amount
FROM txn_fact f JOIN customer_dim c ON f.customer_id = c.customer_id WHERE c.is_prime_member IS NOT NULL GROUP BY c.is_prime_member
