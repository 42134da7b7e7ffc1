SELECT coalesce(sum(f.corrected_price)::DOUBLE, 0.0) AS total_revenue,
       round(sum(f.delivery_days)::DOUBLE / count(f.delivery_days), 2) AS avg_delivery_days,
       round(100.0 * count(*) FILTER (WHERE f.return_status = 'Returned') / count(*), 2) AS return_rate_pct,
       round(sum(f.customer_rating)::DOUBLE / count(f.customer_rating), 2) AS avg_rating
FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key JOIN customer_dim c ON f.customer_id = c.customer_id JOIN product_dim p ON f.product_id = p.product_id
