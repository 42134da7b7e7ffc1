SELECT c.customer_segment, count(*) AS transactions, sum(f.corrected_price)::DOUBLE AS sales
FROM txn_fact f JOIN customer_dim c ON f.customer_id = c.customer_id WHERE c.customer_segment IS NOT NULL GROUP BY c.customer_segment
