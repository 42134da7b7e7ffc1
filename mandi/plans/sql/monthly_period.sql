SELECT d.year, d.month, d.year::VARCHAR || '-' || d.month::VARCHAR AS period, sum(f.corrected_price)::DOUBLE AS revenue
FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key JOIN customer_dim c ON f.customer_id = c.customer_id JOIN product_dim p ON f.product_id = p.product_id GROUP BY d.year, d.month
