SELECT delivery_days, customer_rating::DOUBLE AS customer_rating, count(*) AS count
FROM txn_fact WHERE delivery_days IS NOT NULL AND customer_rating IS NOT NULL GROUP BY delivery_days, customer_rating
