SELECT t.year, t.month, c.state, c.customer_segment, p.category, p.subcategory,
       count(*) AS orders, coalesce(sum(f.corrected_price), 0)::DOUBLE AS revenue,
       count(*) FILTER (f.return_status = 'Returned') AS returned_orders,
       coalesce(sum(f.delivery_days), 0)::BIGINT AS delivery_days_sum, count(f.delivery_days) AS delivery_days_count,
       coalesce(sum(f.customer_rating), 0)::DOUBLE AS rating_sum, count(f.customer_rating) AS rating_count
FROM txn_fact f
LEFT JOIN time_dim t ON f.date_key = t.date_key
LEFT JOIN customer_dim c ON f.customer_id = c.customer_id
LEFT JOIN product_dim p ON f.product_id = p.product_id
GROUP BY ALL
