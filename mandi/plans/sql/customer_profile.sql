SELECT c.customer_id, c.customer_segment, c.city, c.state, c.tier, c.age_range, c.is_prime_member,
       sum(f.corrected_price)::DOUBLE AS total_spend,
       sum(f.corrected_price)::DOUBLE / count(f.corrected_price) AS avg_spend,
       count(f.customer_id) AS orders
FROM customer_dim c LEFT JOIN txn_fact f ON f.customer_id = c.customer_id
WHERE c.customer_id = 'C0000000007'
GROUP BY ALL
