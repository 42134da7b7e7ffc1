SELECT c.tier, d.year, sum(f.corrected_price)::DOUBLE AS sales
FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key JOIN customer_dim c ON f.customer_id = c.customer_id
WHERE c.tier IS NOT NULL GROUP BY c.tier, d.year
