WITH s AS (
  SELECT f.payment_method, count(*) AS count
  FROM txn_fact f LEFT JOIN time_dim d ON f.date_key = d.date_key LEFT JOIN customer_dim c ON f.customer_id = c.customer_id
  WHERE f.payment_method IS NOT NULL GROUP BY f.payment_method)
SELECT payment_method, count, count * 100.0 / (SELECT sum(count) FROM s) AS share_pct FROM s
