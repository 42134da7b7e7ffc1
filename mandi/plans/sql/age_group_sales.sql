SELECT c.age_range, sum(f.corrected_price)::DOUBLE AS sales FROM txn_fact f JOIN customer_dim c ON f.customer_id = c.customer_id WHERE c.age_range IS NOT NULL GROUP BY c.age_range
