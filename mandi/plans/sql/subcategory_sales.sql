SELECT p.subcategory, sum(f.corrected_price)::DOUBLE AS sales FROM txn_fact f JOIN product_dim p ON f.product_id = p.product_id WHERE p.subcategory IS NOT NULL GROUP BY p.subcategory
