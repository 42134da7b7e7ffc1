SELECT c.state, sum(f.corrected_price)::DOUBLE AS revenue
FROM txn_fact f JOIN customer_dim c ON f.customer_id = c.customer_id
WHERE c.state IS NOT NULL
GROUP BY c.state
