SELECT c.state, c.customer_segment AS segment, sum(f.corrected_price)::DOUBLE AS revenue,
       count(f.transaction_id) AS total_transactions, count(DISTINCT f.customer_id) AS unique_customers
FROM txn_fact f JOIN customer_dim c ON f.customer_id = c.customer_id
WHERE c.state IN ('Maharashtra', 'Karnataka') AND c.customer_segment IN ('Premium', 'High')
GROUP BY c.state, c.customer_segment
