SELECT c.customer_segment, c.is_prime_member,
       CASE WHEN c.is_prime_member THEN 'Prime' ELSE 'Non-Prime' END AS member_type,
       sum(f.corrected_price)::DOUBLE / count(f.corrected_price) AS avg_spend
FROM txn_fact f JOIN customer_dim c ON f.customer_id = c.customer_id
WHERE c.customer_segment IS NOT NULL AND c.is_prime_member IS NOT NULL
GROUP BY c.customer_segment, c.is_prime_member
