SELECT d.day_of_week, d.day_name, d.is_weekend, count(*) AS orders,
       sum(f.corrected_price)::DOUBLE AS revenue,
       sum(f.corrected_price)::DOUBLE / count(f.corrected_price) AS avg_order_value
FROM txn_fact f JOIN time_dim d ON f.date_key = d.date_key
GROUP BY d.day_of_week, d.day_name, d.is_weekend
