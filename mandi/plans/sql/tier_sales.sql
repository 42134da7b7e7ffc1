SELECT c.tier, sum(f.corrected_price)::DOUBLE AS sales FROM txn_fact f JOIN customer_dim c ON f.customer_id = c.customer_id WHERE c.tier IS NOT NULL GROUP BY c.tier
