SELECT d.year, d.month, make_date(d.year, d.month, 1) AS month_start, sum(f.corrected_price)::DOUBLE AS revenue
FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key JOIN product_dim p ON f.product_id = p.product_id GROUP BY d.year, d.month
