SELECT d.year, sum(f.corrected_price)::DOUBLE AS sales FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key GROUP BY d.year
