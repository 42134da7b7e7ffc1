SELECT d.year,
       sum(f.corrected_price)::DOUBLE AS total_revenue,
       count(DISTINCT f.customer_id) AS active_customers,
       count(DISTINCT f.transaction_id) AS total_orders,
       sum(f.corrected_price)::DOUBLE / count(DISTINCT f.transaction_id) AS aov
FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key
WHERE d.year IN (2024, 2023)
GROUP BY d.year
