WITH q AS (SELECT d.year, d.quarter, count(*) AS orders, sum(f.corrected_price)::DOUBLE AS revenue
           FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key GROUP BY d.year, d.quarter)
SELECT a.year, a.quarter, a.orders, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) * 100.0 / b.revenue END AS growth_pct
FROM q a LEFT JOIN q b ON a.year * 4 + a.quarter - 1 = b.year * 4 + b.quarter
