SELECT c.state, count(*) AS orders,
       round(sum(f.delivery_days)::DOUBLE / count(f.delivery_days), 2) AS avg_delivery_days,
       round(count(*) FILTER (WHERE f.return_status = 'Returned') * 100.0 / count(*), 2) AS return_rate_pct
FROM txn_fact f JOIN customer_dim c ON f.customer_id = c.customer_id
WHERE c.state IS NOT NULL GROUP BY c.state
