SELECT f.return_status, count(*) AS count
FROM txn_fact f LEFT JOIN time_dim d ON f.date_key = d.date_key LEFT JOIN customer_dim c ON f.customer_id = c.customer_id
WHERE f.return_status IS NOT NULL GROUP BY f.return_status
