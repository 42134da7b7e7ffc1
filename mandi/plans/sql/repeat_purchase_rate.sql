WITH pc AS (
  SELECT d.year, c.customer_segment, f.customer_id, count(*) AS orders
  FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key JOIN customer_dim c ON f.customer_id = c.customer_id
  WHERE c.customer_segment IS NOT NULL GROUP BY ALL)
SELECT year, customer_segment, count(*) AS customers, count(*) FILTER (WHERE orders > 1) AS repeat_customers,
       count(*) FILTER (WHERE orders > 1) * 100.0 / count(*) AS repeat_rate_pct
FROM pc GROUP BY year, customer_segment
