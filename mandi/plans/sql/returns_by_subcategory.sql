SELECT p.subcategory, count(*) AS orders,
       count(*) FILTER (WHERE f.return_status = 'Returned') AS returned_orders,
       round(count(*) FILTER (WHERE f.return_status = 'Returned') * 100.0 / count(*), 2) AS return_rate_pct,
       coalesce(sum(f.corrected_price) FILTER (WHERE f.return_status = 'Returned')::DOUBLE, 0.0) AS returned_revenue
FROM txn_fact f JOIN product_dim p ON f.product_id = p.product_id
WHERE p.subcategory IS NOT NULL GROUP BY p.subcategory
